SELECT dataset, source_id, product, unit, uf, year_month, volume, median_volume, mad,
       0.6745 * (volume - median_volume) / mad AS score
FROM (
    SELECT *, median(abs(volume - median_volume)) OVER (PARTITION BY dataset, source_id, product, unit, uf) AS mad
    FROM (SELECT *, median(volume) OVER series AS median_volume, count(*) OVER series AS n
          FROM series_values WINDOW series AS (PARTITION BY dataset, source_id, product, unit, uf)))
WHERE n >= 12 AND mad >= 0.000001 AND abs(score) > 3.5
