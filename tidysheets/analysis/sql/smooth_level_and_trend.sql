-- Steps through every calendar month; a state is the list [level, trend].
WITH sales AS (FROM series_values WHERE dataset = 'sales_diesel'),
calendar AS (
    SELECT source_id, product, unit, uf, unnest(range(first_t, last_t + 1)) AS t
    FROM (SELECT source_id, product, unit, uf, min(t) AS first_t, max(t) AS last_t FROM sales GROUP BY ALL)),
smoothed AS (
    SELECT source_id, product, unit, uf, max(year_month) AS last_month, count(volume)::INT AS months,
           list_reduce(list([volume, 0] ORDER BY t), lambda state, step: [
               state[1] + 0.9 * state[2] + 0.3 * coalesce(step[1] - state[1] - 0.9 * state[2], 0),
               0.9 * state[2] + 0.03 * coalesce(step[1] - state[1] - 0.9 * state[2], 0)]) AS state
    FROM calendar LEFT JOIN sales USING (source_id, product, unit, uf, t)
    GROUP BY source_id, product, unit, uf)
SELECT * EXCLUDE (state), state[1] AS level, state[2] AS trend, state[1] + 0.9 * state[2] AS outlook
FROM smoothed
