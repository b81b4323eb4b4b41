SELECT dataset, source_id, product, unit, uf, year, month, volume FROM monthly WHERE origin = 'bronze'
