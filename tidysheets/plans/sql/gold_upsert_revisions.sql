SELECT source_id, product, unit, uf, volume, year_month, year, revision_id
FROM monthly
WHERE origin = 'current'
