SELECT uf, product, unit, sum(old) AS volume_before, sum(new) AS volume_after,
       count(revision_id) AS revised_keys, count(is_new) AS new_keys
FROM (
    SELECT uf, product, unit, months_sum AS old FROM oil
    UNION ALL BY NAME
    SELECT uf, product, unit, months_sum AS new, revision_id FROM current_rows
    UNION ALL BY NAME
    SELECT uf, product, unit, true AS is_new FROM winners ANTI JOIN oil USING (source_id, product, unit, uf, year))
GROUP BY ALL
