WITH markets AS (SELECT product, unit, uf, year, month, year_month, sum(volume) AS volume FROM oil_values GROUP BY ALL),
compared AS (
    SELECT product, unit, uf, own.year_month, own.volume,
           sum(other.volume) FILTER (other.year < own.year AND other.month = own.month) AS prior_volume,
           sum(other.volume) FILTER (other.year = own.year) AS year_to_date,
           sum(other.volume) FILTER (other.year < own.year) AS prior_year_to_date
    FROM markets own JOIN markets other USING (product, unit, uf)
    WHERE own.year - other.year IN (0, 1) AND other.month <= own.month
    GROUP BY ALL)
SELECT product, unit, uf, year_month, volume, prior_volume, volume / nullif(prior_volume, 0) AS month_ratio,
       year_to_date, prior_year_to_date, year_to_date / nullif(prior_year_to_date, 0) AS year_to_date_ratio
FROM compared
