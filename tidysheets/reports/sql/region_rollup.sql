SELECT dataset, product, unit, year, level,
       if(level = 'country', NULL, region) AS regiao, if(level = 'state', state, NULL) AS uf,
       sum(volume) AS volume, count(DISTINCT source_id) AS sources
FROM (SELECT dataset, product, unit, year, source_id, volume, uf AS state, states.regiao AS region,
             unnest(['state', 'region', 'country']) AS level
      FROM known_bronze LEFT JOIN states ON states.estado = uf)
GROUP BY ALL
