WITH reread AS (
    SELECT *, [if(regexp_full_match(cell, ' *[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(replace(cell, ',', '.') AS DOUBLE)),
                  TRY_CAST(replace(cell, ',', '.') AS DOUBLE), NULL) FOR cell IN texts] AS numbers
    FROM (SELECT *, [cells[(i + ordinal + 1) % 13 + 2] FOR i IN range(13)] AS texts FROM delivered))
FROM (
    SELECT workbook_id, dataset, row_idx,
           unnest(['vol_jan', 'vol_fev', 'vol_mar', 'vol_abr', 'vol_mai', 'vol_jun', 'vol_jul', 'vol_ago', 'vol_set',
                   'vol_out', 'vol_nov', 'vol_dez', 'vol_total']) AS measure,
           unnest(texts) AS cell, unnest(numbers) AS value,
           abs(round(coalesce(numbers[13], 0) - coalesce(list_sum(numbers[:12]), 0), 6)) <= 0.001 AS confirmed
    FROM reread)
WHERE cell LIKE '%,%' AND value IS NOT NULL
