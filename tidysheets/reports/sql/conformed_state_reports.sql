SELECT dataset, coalesce(official_uf, b.uf) AS uf, coalesce(official_product, b.product) AS product, unit,
       sum(months_sum) AS volume, count(DISTINCT [b.uf, b.product]) AS spellings
FROM bronze b LEFT JOIN official_states USING (uf) LEFT JOIN official_fuels USING (dataset, product)
GROUP BY ALL
