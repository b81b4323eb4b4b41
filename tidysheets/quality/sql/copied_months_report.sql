SELECT * EXCLUDE (months), count(*) OVER same AS key_count, count(DISTINCT source_id) OVER same AS source_count
FROM (
    SELECT DISTINCT dataset, source_id, product, unit, uf, year,
           jan, fev, mar, abr, mai, jun, jul, ago, "set", "out", nov, dez, m[:12] AS months
    FROM bronze
    WHERE keyed AND len([volume FOR volume IN m[:12] IF volume > 0]) >= 6)
WINDOW same AS (PARTITION BY dataset, months)
QUALIFY key_count > 1
