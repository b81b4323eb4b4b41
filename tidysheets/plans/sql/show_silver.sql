SELECT jan, fev, mar, abr, mai, jun, jul, ago, "set", "out", nov, dez, total, product, unit, year, uf, regiao,
       dataset, source_id
FROM bronze
