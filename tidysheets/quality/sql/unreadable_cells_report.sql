SELECT workbook_id, dataset, row_idx, names[j + 2] AS found_in,
       if(j = -1, 'ano', names[((j - ordinal - 1) % 13 + 13) % 13 + 2]) AS belongs_to, cells[j + 2] AS cell
FROM (SELECT *, unnest(range(-1, 13)) AS j,
             ['ano', 'vol_jan', 'vol_fev', 'vol_mar', 'vol_abr', 'vol_mai', 'vol_jun', 'vol_jul', 'vol_ago', 'vol_set',
              'vol_out', 'vol_nov', 'vol_dez', 'vol_total'] AS names
      FROM delivered)
WHERE cells[j + 2] IS NOT NULL AND if(j = -1, ano, raw[j + 1]) IS NULL
