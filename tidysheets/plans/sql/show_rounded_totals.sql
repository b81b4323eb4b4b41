SELECT dataset, source_id, product, unit, uf, year, vol_total, total FROM bronze
