SELECT combustivel, product, count(*) AS row_count FROM bronze GROUP BY ALL
