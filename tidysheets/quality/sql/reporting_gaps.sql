SELECT dataset, source_id, product, unit, uf,
       (lag(year_month) OVER series + INTERVAL 1 MONTH)::DATE AS gap_start,
       (year_month - INTERVAL 1 MONTH)::DATE AS gap_end,
       t - lag(t) OVER series - 1 AS months
FROM series_values
WINDOW series AS (PARTITION BY dataset, source_id, product, unit, uf ORDER BY t)
QUALIFY months > 0
