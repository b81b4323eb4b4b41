SELECT dataset, year, count(*) AS row_count FROM bronze GROUP BY ALL
