SELECT dataset, unnest([
    {rule: 'keys_present', checked: count(origin), failed: count(*) FILTER (NOT keyed)},
    {rule: 'keys_unique', checked: count(*) FILTER (keyed),
     failed: count(*) FILTER (keyed) - count(DISTINCT (source_id, product, unit, uf, year)) FILTER (keyed)},
    {rule: 'unit_suffix', checked: count(combustivel), failed: count(*) FILTER (combustivel NOT LIKE '% (m3)')},
    {rule: 'year_range', checked: count(ano),
     failed: count(*) FILTER (ano NOT BETWEEN 2000 AND 2025 OR ano != trunc(ano))},
    {rule: 'volumes_not_negative', checked: count(origin), failed: count(*) FILTER (negative)},
    {rule: 'total_balanced', checked: count(origin), failed: count(*) FILTER (NOT balanced)}], recursive := true)
FROM (VALUES ('sales_oil_fuels'), ('sales_diesel')) datasets(dataset) LEFT JOIN bronze USING (dataset)
GROUP BY dataset
