SELECT source_id, workbook_id, dataset, product, unit, uf, volume, year_month, year
FROM monthly
WHERE workbook_id IN (SELECT workbook_id FROM editions WHERE is_newest)
