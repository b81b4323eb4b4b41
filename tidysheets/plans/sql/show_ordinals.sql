SELECT workbook_id, dataset, row_idx, ordinal FROM delivered
