WITH so_far AS (
    SELECT *, max(year_month) OVER (PARTITION BY dataset, source_id, product, unit, uf) AS latest,
           max(year_month) OVER (PARTITION BY dataset, source_id) AS source_latest
    FROM series_values WHERE year_month <= DATE '2025-06-01'),
compared AS (
    SELECT dataset, product, unit, uf, year_month, volume, before,
           before > 0 AND prior.latest >= DATE '2024-12-01' AND year_month > prior.latest
               AND prior.latest = prior.source_latest AS is_awaited
    FROM so_far
    FULL JOIN (SELECT dataset, source_id, product, unit, uf, (year_month + INTERVAL 1 YEAR)::DATE AS year_month,
                      volume AS before, latest, source_latest FROM so_far) prior
        USING (dataset, source_id, product, unit, uf, year_month))
SELECT dataset, product, unit, uf, year_month, count(volume) AS reporting, count(*) FILTER (is_awaited) AS awaited,
       coalesce(sum(volume), 0) AS reported_volume,
       coalesce(sum(volume) FILTER (volume > 0 AND before > 0) / sum(before) FILTER (volume > 0 AND before > 0), 1)
           AS growth,
       reported_volume + growth * coalesce(sum(before) FILTER (is_awaited), 0) AS provisional_volume
FROM compared
WHERE year_month BETWEEN DATE '2025-01-01' AND DATE '2025-06-01'
GROUP BY dataset, product, unit, uf, year_month
HAVING reporting + awaited > 0
