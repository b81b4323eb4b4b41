SELECT dataset, product, official_product, distance, count(*) AS row_count, count(DISTINCT source_id) AS source_count
FROM bronze LEFT JOIN official_fuels USING (dataset, product)
WHERE product IS NOT NULL
GROUP BY ALL
