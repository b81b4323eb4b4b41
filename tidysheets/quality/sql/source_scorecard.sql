SELECT dataset, source_id, count(*) AS row_count,
       count(*) FILTER (broken[1]) AS keys_present, count(*) FILTER (broken[2]) AS keys_unique,
       count(*) FILTER (broken[3]) AS unit_suffix, count(*) FILTER (broken[4]) AS year_range,
       count(*) FILTER (broken[5]) AS volumes_not_negative, count(*) FILTER (broken[6]) AS total_balanced,
       count(*) FILTER (NOT list_contains(broken, true)) / count(*) AS valid_share
FROM (
    SELECT *, [NOT keyed, keyed AND count(*) OVER (PARTITION BY dataset, source_id, product, unit, uf, year) > 1,
               combustivel NOT LIKE '% (m3)', ano NOT BETWEEN 2000 AND 2025 OR ano != trunc(ano), negative,
               NOT balanced] AS broken
    FROM bronze)
GROUP BY dataset, source_id
