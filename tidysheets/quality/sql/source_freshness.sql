SELECT dataset, source_id, max(year_month) AS last_month,
       date_diff('month', max(year_month), DATE '2025-06-01')::INT AS months_behind,
       count(DISTINCT (product, unit, uf)) FILTER (year_month IS NOT NULL) AS series_count,
       count(*) FILTER (year_month = DATE '2025-06-01') AS current_series
FROM (SELECT DISTINCT dataset, source_id FROM bronze)
LEFT JOIN (FROM series_values WHERE year_month <= DATE '2025-06-01') USING (dataset, source_id)
GROUP BY dataset, source_id
