SELECT dataset, uf, official_uf, sigla, official_regiao, count(*) AS row_count,
       if(official_uf IS NULL, NULL, count(*) FILTER (given.name IS DISTINCT FROM official.name)) AS wrong_region,
       sum(months_sum) AS volume
FROM bronze
LEFT JOIN official_states USING (uf)
LEFT JOIN folded given ON given.spelling = regiao
LEFT JOIN folded official ON official.spelling = official_regiao
GROUP BY dataset, uf, official_uf, sigla, official_regiao
