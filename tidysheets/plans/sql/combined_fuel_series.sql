SELECT dataset, product, unit, uf, year_month, sum(volume) AS volume, count(DISTINCT source_id) AS sources
FROM known_bronze k
WHERE NOT (dataset = 'sales_oil_fuels' AND product = 'DIESEL AGREGADO' AND EXISTS (
    FROM known_bronze d
    WHERE d.dataset = 'sales_diesel'
      AND d.source_id = k.source_id AND d.unit = k.unit AND d.uf = k.uf AND d.year_month = k.year_month))
GROUP BY ALL
