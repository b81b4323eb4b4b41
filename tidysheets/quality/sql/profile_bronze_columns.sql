SELECT dataset, column_name, count(origin) AS row_count, count(origin) - count(value) AS nulls,
       count(*) FILTER (value = 0) AS zeros, count(*) FILTER (value < 0) AS negatives,
       count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (
    SELECT dataset, origin, unnest(list_prepend(ano, m)) AS value,
           unnest(['ano', 'vol_jan', 'vol_fev', 'vol_mar', 'vol_abr', 'vol_mai', 'vol_jun', 'vol_jul', 'vol_ago',
                   'vol_set', 'vol_out', 'vol_nov', 'vol_dez', 'vol_total']) AS column_name
    FROM (VALUES ('sales_oil_fuels'), ('sales_diesel')) datasets(dataset) LEFT JOIN bronze USING (dataset))
GROUP BY dataset, column_name
