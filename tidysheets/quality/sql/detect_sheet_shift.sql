SELECT workbook_id, dataset, best.row_count, best.expected_phase, best.phase,
       expected.votes AS balanced_expected, best.votes AS balanced_best
FROM phases best JOIN phases expected USING (workbook_id, dataset)
WHERE best.wins AND expected.phase = expected.expected_phase
