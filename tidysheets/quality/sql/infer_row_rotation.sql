SELECT workbook_id, dataset, row_idx, coalesce(list(places ORDER BY places) FILTER (balanced), []) AS shifts,
       CASE count_if(balanced) WHEN 0 THEN 'none' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS verdict,
       if(count_if(balanced) = 1, max(m[13]) FILTER (balanced), NULL) AS total
FROM rotations
GROUP BY workbook_id, dataset, row_idx
