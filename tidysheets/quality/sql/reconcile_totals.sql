SELECT r.workbook_id, r.dataset, r.row_idx, r.places AS shift, r.m[13] AS total,
       coalesce(list_sum(r.m[:12]), 0) AS months_sum, round(coalesce(total, 0) - months_sum, 6) AS diff,
       r.balanced, unrotated.balanced AS balanced_before
FROM rotations r JOIN rotations unrotated USING (workbook_id, dataset, row_idx)
WHERE r.shift = r.ordinal % 13 + 1 AND unrotated.shift = 13
