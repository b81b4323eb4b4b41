SELECT source_id, product, unit, uf, origin IS NOT NULL AS found, year, regiao,
       jan, fev, mar, abr, mai, jun, jul, ago, "set", "out", nov, dez, total
FROM (SELECT DISTINCT source_id, product, unit, uf
      FROM (FROM revisions WHERE keyed ORDER BY published_at DESC, revision_id DESC LIMIT 20))
LEFT JOIN oil USING (source_id, product, unit, uf)
