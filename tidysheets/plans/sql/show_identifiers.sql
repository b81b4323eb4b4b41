SELECT product, unit, year, uf, regiao, dataset, source_id FROM bronze
