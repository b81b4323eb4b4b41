SELECT as_of, product, unit, uf, year, sum(months_sum) AS volume, count(revision_id) AS revised_keys
FROM (
    FROM (SELECT *, (DATE '2025-08-01' + to_months(unnest(range(6))::INT))::DATE AS as_of
          FROM (FROM oil UNION ALL FROM revisions) WHERE keyed)
    WHERE origin = 'bronze' OR received_at < as_of
    QUALIFY rank() OVER (PARTITION BY as_of, source_id, product, unit, uf, year
                         ORDER BY published_at DESC NULLS LAST, revision_id DESC NULLS LAST) = 1)
GROUP BY ALL
