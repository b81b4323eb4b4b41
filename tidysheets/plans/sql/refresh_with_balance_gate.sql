SELECT workbook_id, count(*) AS row_count, count_if(NOT balanced)::BIGINT AS unbalanced,
       bool_and(balanced) AS published,
       if(published, 12 * row_count, 0) AS gold_rows, if(published, sum(months_sum), NULL) AS gold_volume
FROM repaired
GROUP BY workbook_id
