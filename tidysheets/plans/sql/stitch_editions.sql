SELECT workbook_id, dataset, row_idx,
       jan, fev, mar, abr, mai, jun, jul, ago, "set", "out", nov, dez, total, product, unit, year, uf, regiao, source_id
FROM repaired
WHERE year IS NOT NULL
QUALIFY rank() OVER (PARTITION BY source_id, dataset, year ORDER BY published_at DESC, workbook_id DESC) = 1
