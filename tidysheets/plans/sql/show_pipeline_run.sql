SELECT dataset, year, 12 * count(*) AS row_count, sum(months_sum) AS volume FROM repaired GROUP BY ALL
