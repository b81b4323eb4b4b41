WITH sales AS (SELECT source_id, product, unit, uf, year, sum(volume) AS sold FROM oil_values GROUP BY ALL)
SELECT product, unit, uf, year,
       count(*) FILTER (prior IS NULL) AS entered,
       count(*) FILTER (sold IS NULL) AS left_count,
       count(sold + prior) AS stayed,
       coalesce(sum(sold) FILTER (prior IS NULL), 0) AS entered_volume,
       coalesce(sum(prior) FILTER (sold IS NULL), 0) AS left_volume,
       coalesce(sum(sold) FILTER (prior IS NOT NULL), 0) AS stayed_volume,
       coalesce(sum(prior) FILTER (sold IS NOT NULL), 0) AS stayed_prior_volume
FROM sales FULL JOIN (SELECT source_id, product, unit, uf, year + 1 AS year, sold AS prior FROM sales)
    USING (source_id, product, unit, uf, year)
GROUP BY product, unit, uf, year
