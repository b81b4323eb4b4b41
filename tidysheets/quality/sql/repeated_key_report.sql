SELECT dataset, source_id, product, unit, uf, year,
       count(*) AS row_count, count(DISTINCT m) AS versions, sum(months_sum) AS volume
FROM bronze
WHERE keyed
GROUP BY ALL
HAVING count(*) > 1
