-- Terms shared by the plain SQL statements of the jobs, in DuckDB's dialect. They favour clarity over speed.
WITH
-- The distinct oil and diesel rows of the sheets, with the year and the measures read as numbers.
delivered AS (
    SELECT * EXCLUDE (numbers), numbers[1] AS ano, numbers[2:] AS raw,
           row_idx + if(dataset = 'sales_diesel', oil_rows, 0) AS ordinal
    FROM (
        SELECT *, count_if(dataset = 'sales_oil_fuels') OVER (PARTITION BY workbook_id)::BIGINT AS oil_rows,
               [if(regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                   AND isfinite(TRY_CAST(cell AS DOUBLE)), TRY_CAST(cell AS DOUBLE), NULL) FOR cell IN cells] AS numbers
        FROM (
            SELECT DISTINCT workbook_id, if(sheet_name = 'DPCache_m3', 'sales_oil_fuels', 'sales_diesel') AS dataset,
                   row_idx, combustivel, regiao, estado, list_value(ano, *COLUMNS('^vol_')) AS cells
            FROM sheet_rows WHERE sheet_name IN ('DPCache_m3', 'DPCache_m3_2')))),

-- Every delivered row under each of the thirteen shifts.
rotations AS (
    SELECT *, abs(round(coalesce(m[13], 0) - coalesce(list_sum(m[:12]), 0), 6)) <= 0.001 AS balanced
    FROM (SELECT *, shift::INT AS places, [raw[(i + shift) % 13 + 1] FOR i IN range(13)] AS m
          FROM (SELECT *, unnest(range(1, 14)) AS shift FROM delivered))),

-- Per sheet, how many rows balance in each phase, and which phase wins.
phases AS (
    SELECT *, row_number() OVER (PARTITION BY workbook_id, dataset
                                 ORDER BY votes DESC, phase = expected_phase DESC, phase) = 1 AS wins
    FROM (
        SELECT workbook_id, dataset, phase::INT AS phase, count(*) AS row_count, count_if(balanced)::BIGINT AS votes,
               min((ordinal - row_idx) % 13)::INT AS expected_phase
        FROM (SELECT *, unnest(range(-1, 13)) AS phase FROM rotations)
        WHERE shift = if(phase = -1, 13, (row_idx + phase) % 13 + 1)
        GROUP BY workbook_id, dataset, phase)),

editions AS (
    SELECT *, lag(workbook_id) OVER in_time AS previous_id, lead(workbook_id) OVER in_time IS NULL AS is_newest
    FROM (SELECT workbook_id, max(source_id) AS source_id, max(published_at) AS published_at
          FROM sheet_rows GROUP BY workbook_id)
    WINDOW in_time AS (PARTITION BY source_id ORDER BY published_at, workbook_id)),

-- Bronze rows, revisions and repaired rows side by side, with their thirteen measures in the list m.
measured AS (
    SELECT 'bronze' AS origin, 'sales_oil_fuels' AS dataset, source_id, combustivel, ano, regiao, estado,
           list_value(*COLUMNS('^vol_')) AS m
    FROM bronze_oil
    UNION ALL BY NAME
    SELECT 'bronze' AS origin, 'sales_diesel' AS dataset, source_id, combustivel, ano, regiao, estado,
           list_value(*COLUMNS('^vol_')) AS m
    FROM bronze_diesel
    UNION ALL BY NAME
    SELECT DISTINCT 'revision' AS origin, 'sales_oil_fuels' AS dataset, revision_id, source_id, published_at,
           received_at, combustivel, ano, regiao, estado, list_value(*COLUMNS('^vol_')) AS m
    FROM oil_revisions
    UNION ALL BY NAME
    SELECT 'sheet' AS origin, dataset, workbook_id, row_idx, source_id, published_at, combustivel, ano, regiao, estado,
           [raw[(i + ordinal + 1) % 13 + 1] FOR i IN range(13)] AS m
    FROM delivered JOIN editions USING (workbook_id)),

-- The same rows with all their bronze and silver columns.
typed AS (
    SELECT *,
           m[1] AS vol_jan, m[2] AS vol_fev, m[3] AS vol_mar, m[4] AS vol_abr, m[5] AS vol_mai, m[6] AS vol_jun,
           m[7] AS vol_jul, m[8] AS vol_ago, m[9] AS vol_set, m[10] AS vol_out, m[11] AS vol_nov, m[12] AS vol_dez,
           m[13] AS vol_total,
           m[1] AS jan, m[2] AS fev, m[3] AS mar, m[4] AS abr, m[5] AS mai, m[6] AS jun,
           m[7] AS jul, m[8] AS ago, m[9] AS "set", m[10] AS "out", m[11] AS nov, m[12] AS dez,
           coalesce(round(TRY_CAST(m[13]::VARCHAR AS DECIMAL(38, 20)), 3)::VARCHAR::DOUBLE, m[13]) AS total,
           left(combustivel, greatest(length(combustivel) - 5, 0)) AS product,
           right(left(combustivel, greatest(length(combustivel) - 1, 0)), 2) AS unit,
           TRY_CAST(trunc(ano) AS INT) AS year,
           estado AS uf,
           combustivel IS NOT NULL AND estado IS NOT NULL AND TRY_CAST(trunc(ano) AS INT) IS NOT NULL AS keyed,
           list_sum(m[:12]) AS months_sum,
           abs(round(coalesce(m[13], 0) - coalesce(list_sum(m[:12]), 0), 6)) <= 0.001 AS balanced,
           coalesce(list_min(m) < 0, false) AS negative
    FROM measured),

bronze AS (FROM typed WHERE origin = 'bronze'),
oil AS (FROM bronze WHERE dataset = 'sales_oil_fuels'),
diesel AS (FROM bronze WHERE dataset = 'sales_diesel'),
revisions AS (FROM typed WHERE origin = 'revision'),
repaired AS (FROM typed WHERE origin = 'sheet'),

winners AS (
    FROM revisions WHERE keyed
    QUALIFY row_number() OVER (PARTITION BY source_id, product, unit, uf, year
                               ORDER BY published_at DESC, revision_id DESC) = 1),
current_rows AS (
    FROM winners UNION ALL FROM oil ANTI JOIN winners USING (source_id, product, unit, uf, year)),

-- Twelve rows per row, and those of them with a known volume.
monthly AS (
    SELECT *, m[month] AS volume, if(year BETWEEN 1000 AND 9999, make_date(year, month, 1), NULL) AS year_month
    FROM (SELECT *, unnest(range(1, 13))::INT AS month
          FROM (FROM typed UNION ALL SELECT * REPLACE ('current' AS origin) FROM current_rows))),
known AS (
    FROM monthly WHERE product IS NOT NULL AND uf IS NOT NULL AND year_month IS NOT NULL AND volume IS NOT NULL),
known_bronze AS (FROM known WHERE origin = 'bronze'),

-- The value of each series in each month; t counts months.
series_values AS (
    SELECT dataset, source_id, product, unit, uf, year, month, year_month, year * 12 + month AS t, sum(volume) AS volume
    FROM known_bronze GROUP BY ALL),
oil_values AS (FROM series_values WHERE dataset = 'sales_oil_fuels'),

-- Every name of a product, state or region in folded form.
folded AS (
    SELECT spelling, trim(regexp_replace(upper(strip_accents(spelling)), ' +', ' ', 'g'), ' ') AS name
    FROM (SELECT unnest([product, uf, regiao]) AS spelling FROM bronze
          UNION SELECT unnest([estado, sigla, regiao]) FROM states
          UNION SELECT product FROM fuels)),

-- DuckDB measures edits in bytes, so for distances every other character is reduced to one byte.
narrowed AS (SELECT spelling AS product, regexp_replace(name, '[^ -~]', chr(1), 'g') AS name FROM folded),

-- The official state of each spelling, and the nearest official fuel of each product.
official_states AS (
    SELECT given.spelling AS uf, estado AS official_uf, sigla, regiao AS official_regiao
    FROM states
    JOIN folded official ON official.spelling IN (estado, sigla)
    JOIN folded given USING (name)
    QUALIFY row_number() OVER (PARTITION BY given.spelling ORDER BY estado) = 1),
official_fuels AS (
    SELECT dataset, given.product, official.product AS official_product,
           levenshtein(given.name, official.name)::INT AS distance
    FROM ((SELECT DISTINCT dataset, product FROM bronze) JOIN narrowed USING (product)) given
    JOIN (fuels JOIN narrowed USING (product)) official USING (dataset)
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY dataset, given.product ORDER BY distance, official_product) = 1)
