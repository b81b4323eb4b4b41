SELECT dataset, source_id, product, unit, uf, year_month, volume,
       sum(volume) OVER twelve AS rolling_volume, (count(*) OVER twelve)::INT AS months_covered
FROM series_values
WINDOW twelve AS (PARTITION BY dataset, source_id, product, unit, uf ORDER BY t RANGE 11 PRECEDING)
