SELECT jan, fev, mar, abr, mai, jun, jul, ago, "set", "out", nov, dez, total, product, unit, year, uf, regiao,
       source_id, revision_id
FROM (FROM current_rows WHERE year = 2024 UNION ALL FROM oil WHERE year IS DISTINCT FROM 2024)
