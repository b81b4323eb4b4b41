SELECT *, CASE WHEN types_volume IS NULL THEN 'only_oil' WHEN oil_volume IS NULL THEN 'only_diesel' ELSE 'mismatch' END
              AS status
FROM (SELECT source_id, uf, year_month, sum(volume) AS oil_volume
      FROM oil_values WHERE unit = 'm3' AND product = 'DIESEL AGREGADO' GROUP BY ALL)
FULL JOIN (SELECT source_id, uf, year_month, sum(volume) AS types_volume
           FROM series_values WHERE unit = 'm3' AND dataset = 'sales_diesel' GROUP BY ALL)
    USING (source_id, uf, year_month)
WHERE coalesce(abs(round(oil_volume - types_volume, 6)) > 0.001, true)
