SELECT dataset, product, unit, uf, year_month,
       sum(volume) AS volume, count(volume) AS reported, count(*) - count(volume) AS unreported
FROM monthly
WHERE origin = 'bronze' AND year_month BETWEEN DATE '2023-07-01' AND DATE '2024-06-01'
GROUP BY dataset, product, unit, uf, year_month
