SELECT dataset, uf, product, unit, sum(months_sum) AS volume, count(DISTINCT workbook_id) AS sources
FROM repaired
WHERE workbook_id IN (SELECT workbook_id FROM editions WHERE is_newest)
GROUP BY ALL
