WITH seasons AS (
    SELECT product, unit, list(weight ORDER BY month) AS weights
    FROM (SELECT product, unit, month, coalesce(sum(volume) FILTER (volume > 0), 0) AS weight
          FROM monthly WHERE origin = 'bronze' AND dataset = 'sales_oil_fuels' AND keyed GROUP BY ALL)
    GROUP BY ALL),
withheld AS (
    SELECT *, round(vol_total - coalesce(months_sum, 0), 6) AS remainder,
           [i FOR i IN range(1, 13) IF m[i] IS NULL] AS empty,
           list_sum([weights[i] FOR i IN range(1, 13) IF m[i] IS NULL]) AS all_weights
    FROM oil JOIN seasons USING (product, unit)
    WHERE keyed)
SELECT source_id, product, unit, uf, year, month, remainder,
       if(all_weights = 0, remainder / len(empty), remainder * weights[month] / all_weights) AS estimate
FROM (SELECT *, unnest(empty)::INT AS month FROM withheld WHERE remainder > 0.001)
