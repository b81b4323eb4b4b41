WITH official AS (FROM oil_values WHERE unit = 'm3' AND volume > 0 AND product IN (SELECT product FROM fuels)),
growths AS (
    SELECT source_id, product, uf, t, ln(volume / prior) AS growth
    FROM official JOIN (SELECT source_id, product, uf, t + 12 AS t, volume AS prior FROM official)
        USING (source_id, product, uf, t))
SELECT uf, a.product AS product_a, b.product AS product_b, count(*) AS observations,
       if(count(DISTINCT a.growth) > 1 AND count(DISTINCT b.growth) > 1, corr(a.growth, b.growth), NULL) AS correlation
FROM growths a JOIN growths b USING (source_id, uf, t)
WHERE a.product < b.product
GROUP BY ALL
HAVING count(*) >= 24
