SELECT dataset, year, month, sum(volume) AS volume, year_month FROM monthly WHERE origin = 'bronze' GROUP BY ALL
