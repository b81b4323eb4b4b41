WITH RECURSIVE products AS (
    SELECT product, name, count(*) AS row_count FROM oil JOIN narrowed USING (product) GROUP BY ALL),
links AS (
    SELECT a.product, b.product AS other
    FROM products a JOIN products b ON abs(length(a.name) - length(b.name)) <= 1
    WHERE if(a.name = b.name, true, levenshtein(a.name, b.name) = 1)),
reachable AS (
    FROM links
    UNION
    SELECT reachable.product, links.other FROM reachable JOIN links ON links.product = reachable.other)
SELECT own.product, own.row_count, first(member.product ORDER BY member.row_count DESC, member.product) AS group_name,
       count(*) AS group_size, sum(member.row_count)::BIGINT AS group_rows
FROM reachable
JOIN products own ON own.product = reachable.product
JOIN products member ON member.product = reachable.other
GROUP BY own.product, own.row_count
