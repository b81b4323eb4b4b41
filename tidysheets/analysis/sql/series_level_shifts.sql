WITH series AS (
    SELECT source_id, product, unit, uf, list(ln(volume) ORDER BY t) AS logs, list(year_month ORDER BY t) AS dates
    FROM oil_values WHERE volume > 0 GROUP BY ALL),
splits AS (
    SELECT *, k * list_var_pop(logs[:k]) + (len(logs) - k) * list_var_pop(logs[k + 1:]) AS squares
    FROM (SELECT *, unnest(range(12, len(logs) - 11)) AS k FROM series)),
best AS (FROM splits QUALIFY squares <= min(squares) OVER (PARTITION BY source_id, product, unit, uf) + 1e-9)
SELECT source_id, product, unit, uf, dates[k + 1] AS shift_month, k::INT AS months_before,
       (len(logs) - k)::INT AS months_after, exp(list_avg(logs[:k])) AS level_before,
       exp(list_avg(logs[k + 1:])) AS level_after, level_after / level_before AS ratio
FROM best
QUALIFY k = min(k) OVER (PARTITION BY source_id, product, unit, uf)
