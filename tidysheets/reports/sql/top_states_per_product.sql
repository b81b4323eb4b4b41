SELECT dataset, product, unit, year, (row_number() OVER (sales ORDER BY round(volume, 6) DESC, uf))::INT AS position,
       uf, volume, volume / nullif(sum(volume) OVER sales, 0) AS share
FROM (SELECT dataset, product, unit, year, uf, sum(volume) AS volume FROM known_bronze GROUP BY ALL)
WINDOW sales AS (PARTITION BY dataset, product, unit, year)
QUALIFY position <= 5
