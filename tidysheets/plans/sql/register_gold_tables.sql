SELECT dataset, year, count(*) AS row_count, count(*) - count(volume) AS null_volumes, sum(volume) AS volume,
       min(year_month) FILTER (volume IS NOT NULL) AS first_month,
       max(year_month) FILTER (volume IS NOT NULL) AS last_month
FROM monthly
WHERE origin = 'bronze'
GROUP BY dataset, year
