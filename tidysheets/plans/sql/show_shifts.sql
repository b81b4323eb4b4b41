SELECT dataset, (ordinal % 13 + 1)::INT AS shift, count(*) AS row_count FROM delivered GROUP BY ALL
