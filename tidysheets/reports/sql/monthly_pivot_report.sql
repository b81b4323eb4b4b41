SELECT dataset, product, unit, uf, year,
       sum(volume) FILTER (month = 1) AS jan, sum(volume) FILTER (month = 2) AS fev,
       sum(volume) FILTER (month = 3) AS mar, sum(volume) FILTER (month = 4) AS abr,
       sum(volume) FILTER (month = 5) AS mai, sum(volume) FILTER (month = 6) AS jun,
       sum(volume) FILTER (month = 7) AS jul, sum(volume) FILTER (month = 8) AS ago,
       sum(volume) FILTER (month = 9) AS "set", sum(volume) FILTER (month = 10) AS "out",
       sum(volume) FILTER (month = 11) AS nov, sum(volume) FILTER (month = 12) AS dez,
       sum(volume) AS total, (count(DISTINCT month) FILTER (volume IS NOT NULL))::INT AS months_reported
FROM monthly
WHERE origin = 'bronze' AND year_month IS NOT NULL
GROUP BY ALL
