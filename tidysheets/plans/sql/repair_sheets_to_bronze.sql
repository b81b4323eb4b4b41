SELECT workbook_id, dataset, row_idx, combustivel, ano, regiao, estado, COLUMNS('^vol_')
FROM repaired
