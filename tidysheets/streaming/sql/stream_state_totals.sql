SELECT product, unit, uf, year_month, sum(volume) AS volume, count(*) AS sources
FROM known
WHERE origin = 'current' AND revision_id IS NOT NULL
GROUP BY ALL
