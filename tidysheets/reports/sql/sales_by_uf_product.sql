SELECT uf, product, unit, sum(volume) AS volume
FROM monthly
WHERE origin = 'bronze' AND dataset = 'sales_oil_fuels'
GROUP BY ALL
