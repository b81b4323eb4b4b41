SELECT dataset, source_id, combustivel, ano, regiao, estado, COLUMNS('^vol_')
FROM repaired
WHERE workbook_id IN (SELECT workbook_id FROM editions WHERE is_newest)
