SELECT workbook_id, dataset, row_idx, raw AS delivered, m AS rotated FROM rotations WHERE shift = ordinal % 13 + 1
