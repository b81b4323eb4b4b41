SELECT workbook_id, dataset, row_idx, phase, combustivel, ano, regiao, estado,
       m[1] AS vol_jan, m[2] AS vol_fev, m[3] AS vol_mar, m[4] AS vol_abr, m[5] AS vol_mai, m[6] AS vol_jun,
       m[7] AS vol_jul, m[8] AS vol_ago, m[9] AS vol_set, m[10] AS vol_out, m[11] AS vol_nov, m[12] AS vol_dez,
       m[13] AS vol_total, balanced
FROM rotations JOIN phases USING (workbook_id, dataset)
WHERE wins AND shift = if(phase = -1, 13, (row_idx + phase) % 13 + 1)
