SELECT uf, product AS diesel_type, unit, sum(volume) AS volume
FROM monthly
WHERE origin = 'bronze' AND dataset = 'sales_diesel'
GROUP BY ALL
