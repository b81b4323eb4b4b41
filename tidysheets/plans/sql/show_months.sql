SELECT dataset, source_id, product, unit, uf, year, jan, fev, mar, abr, mai, jun, jul, ago, "set", "out", nov, dez
FROM bronze
