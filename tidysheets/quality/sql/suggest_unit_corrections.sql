WITH typical AS (
    SELECT *, list_median(positive) AS typical
    FROM (SELECT *, [volume FOR volume IN m[:12] IF volume > 0] AS positive FROM bronze)
    WHERE len(positive) >= 4),
corrected AS (
    SELECT *, [if(volume / 1000 BETWEEN typical / 3 AND typical * 3, volume / 1000, volume)
               FOR volume IN m[:12]] AS months
    FROM typical)
SELECT dataset, source_id, product, unit, uf, year, month, m[month] AS volume, months[month] AS suggested, typical,
       abs(round(coalesce(vol_total, 0) - list_sum(months), 6)) <= 0.001 AS total_agrees
FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM corrected)
WHERE m[month] != months[month]
