WITH versions AS (
    FROM monthly WHERE origin = 'revision' AND keyed
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY source_id, product, unit, uf, year, published_at)),
changes AS (
    FROM versions
    QUALIFY volume IS DISTINCT FROM
            lag(volume) OVER (PARTITION BY source_id, product, unit, uf, year, month ORDER BY published_at))
SELECT source_id, product, unit, uf, year, month, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY source_id, product, unit, uf, year, month ORDER BY published_at)
           AS valid_to,
       volume, revision_id
FROM changes
