SELECT cell AS ano, year, row_count
FROM (SELECT ano AS cell, count(*) AS row_count
      FROM sheet_rows WHERE sheet_name IN ('DPCache_m3', 'DPCache_m3_2') GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT cells[1] AS cell, TRY_CAST(trunc(ano) AS INT) AS year FROM delivered) USING (cell)
