SELECT source_id, product, unit, uf, year_month, volume, false AS filled FROM oil_values
UNION ALL
SELECT source_id, product, unit, uf, (year_month + to_months(k::INT))::DATE, volume + (later - volume) * k / span, true
FROM (
    SELECT *, unnest(range(1, span)) AS k
    FROM (SELECT *, lead(volume) OVER series AS later, lead(t) OVER series - t AS span
          FROM oil_values WINDOW series AS (PARTITION BY source_id, product, unit, uf ORDER BY t))
    WHERE span <= 4)
