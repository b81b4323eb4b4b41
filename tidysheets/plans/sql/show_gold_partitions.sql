SELECT dataset, year, 12 * count(*) AS row_count FROM bronze GROUP BY ALL
