WITH figures AS (
    SELECT workbook_id, dataset, product, unit, uf, year_month, sum(volume) AS volume
    FROM known WHERE origin = 'sheet' GROUP BY ALL),
later AS (
    SELECT source_id, workbook_id, previous_id, dataset, product, unit, uf, year_month, volume AS new_volume
    FROM editions JOIN figures USING (workbook_id) WHERE previous_id IS NOT NULL),
earlier AS (
    SELECT source_id, e.workbook_id, previous_id, dataset, product, unit, uf, year_month, volume AS old_volume
    FROM editions e JOIN figures f ON f.workbook_id = e.previous_id)
SELECT *, CASE WHEN old_volume IS NULL THEN 'added' WHEN new_volume IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM earlier FULL JOIN later USING (source_id, workbook_id, previous_id, dataset, product, unit, uf, year_month)
WHERE coalesce(abs(round(new_volume - old_volume, 6)) > 0.001, true)
