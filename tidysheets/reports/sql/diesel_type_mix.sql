WITH shares AS (
    SELECT *, volume / nullif(sum(volume) OVER (PARTITION BY uf, unit, year), 0) AS share
    FROM (SELECT uf, unit, year, product AS diesel_type, sum(volume) AS volume
          FROM known_bronze WHERE dataset = 'sales_diesel' GROUP BY ALL))
FROM shares LEFT JOIN (SELECT uf, unit, year + 1 AS year, diesel_type, share AS prior_share FROM shares)
    USING (uf, unit, year, diesel_type)
