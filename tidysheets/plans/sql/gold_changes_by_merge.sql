WITH figures AS (
    SELECT source_id, product, unit, uf, year, month,
           count(*) FILTER (origin = 'bronze') AS old_rows, count(*) FILTER (origin = 'current') AS new_rows,
           sum(volume) FILTER (origin = 'bronze') AS old_volume, sum(volume) FILTER (origin = 'current') AS new_volume
    FROM monthly WHERE dataset = 'sales_oil_fuels' AND origin IN ('bronze', 'current') GROUP BY ALL)
SELECT *, if(old_rows = 0, 'added', 'changed') AS change
FROM figures
WHERE old_rows != new_rows
   OR coalesce(abs(round(new_volume - old_volume, 6)) > 0.001, new_volume IS DISTINCT FROM old_volume)
