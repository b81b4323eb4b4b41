SELECT published_at::DATE AS day, count(*) AS revisions, count(DISTINCT source_id) AS sources,
       count(*) FILTER (received_at > published_at + INTERVAL 48 HOURS) AS late,
       count(*) FILTER (NOT keyed) AS unkeyed,
       count(*) FILTER (NOT balanced) AS unbalanced,
       count(*) FILTER (negative) AS negative
FROM revisions
GROUP BY ALL
