SELECT dataset, uf, product, unit, sum(months_sum) AS volume FROM bronze GROUP BY ALL
