SELECT dataset, product, unit, uf, year, count(*) AS sources, sum(sold) AS volume, sum(share * share) AS hhi,
       min(source_id) FILTER (place = 1) AS leader_id, sum(share) FILTER (place <= 4) AS top_four_share
FROM (
    SELECT *, sold / sum(sold) OVER market AS share, row_number() OVER (market ORDER BY sold DESC, source_id) AS place
    FROM (SELECT dataset, product, unit, uf, year, source_id, round(sum(volume), 6) AS sold
          FROM known_bronze GROUP BY ALL)
    WHERE sold > 0
    WINDOW market AS (PARTITION BY dataset, product, unit, uf, year))
GROUP BY ALL
