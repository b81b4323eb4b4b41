WITH centred AS (
    SELECT *, year - avg(year) OVER calendar_month AS x, ln(volume) - avg(ln(volume)) OVER calendar_month AS y
    FROM series_values WHERE volume > 0
    WINDOW calendar_month AS (PARTITION BY dataset, source_id, product, unit, uf, month)),
fitted AS (
    SELECT *, sum(x * y) OVER series / sum(x * x) OVER series AS slope
    FROM centred
    WINDOW series AS (PARTITION BY dataset, source_id, product, unit, uf)
    QUALIFY count(*) OVER series >= 24)
SELECT dataset, source_id, product, unit, uf, count(*)::INT AS months, exp(min(slope)) AS growth_factor,
       exp(sqrt(avg(pow(y - slope * x, 2)))) AS spread_factor
FROM fitted
GROUP BY ALL
