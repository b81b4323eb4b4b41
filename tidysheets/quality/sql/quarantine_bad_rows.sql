SELECT dataset, source_id, combustivel, ano, regiao, estado, COLUMNS('^vol_'), [reason FOR reason IN [
    if(NOT keyed, 'keys_present', NULL),
    if(keyed AND key_rows > 1, 'keys_unique', NULL),
    if(combustivel NOT LIKE '% (m3)', 'unit_suffix', NULL),
    if(ano NOT BETWEEN 2000 AND 2025 OR ano != trunc(ano), 'year_range', NULL),
    if(negative, 'volumes_not_negative', NULL),
    if(NOT balanced, 'total_balanced', NULL)] IF reason IS NOT NULL] AS reasons
FROM (SELECT *, count(*) OVER (PARTITION BY dataset, source_id, product, unit, uf, year) AS key_rows FROM bronze)
WHERE len(reasons) > 0
