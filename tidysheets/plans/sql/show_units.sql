SELECT dataset, unit, count(*) AS row_count FROM bronze GROUP BY ALL
