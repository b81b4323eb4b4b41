SELECT dataset, year, month, sum(volume) AS volume, year || '-' || month AS period
FROM monthly
WHERE origin = 'bronze'
GROUP BY ALL
