SELECT dataset, source_id, product, unit, uf, year, COLUMNS('^vol_') * if(unit = 'm3', 1000, NULL) FROM bronze
