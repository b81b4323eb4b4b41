SELECT product, unit, date_diff('month', year_month, first_published)::INT AS age_months,
       count(*) AS figures, count_if(abs(round(b - a, 6)) > 0.001)::BIGINT AS corrected,
       sum(abs(a)) AS first_volume, sum(abs(b - a)) AS absolute_change,
       sum(abs(b - a)) / nullif(sum(abs(a)), 0) AS change_ratio
FROM (
    SELECT source_id, product, unit, uf, year_month, min(published_at) AS first_published,
           first(volume ORDER BY published_at, revision_id) AS a, last(volume ORDER BY published_at, revision_id) AS b
    FROM known WHERE origin = 'revision'
    GROUP BY ALL HAVING count(*) >= 2)
GROUP BY ALL
