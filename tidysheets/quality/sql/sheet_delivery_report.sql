WITH sheets AS (
    SELECT workbook_id, if(sheet_name = 'DPCache_m3', 'sales_oil_fuels', 'sales_diesel') AS dataset,
           count(DISTINCT row_idx) AS row_count, count(*) - row_count AS copies,
           max(row_idx) + 1 - row_count AS missing,
           min(received_at) AS first_received, max(first_seen) AS last_received
    FROM (SELECT *, min(received_at) OVER (PARTITION BY workbook_id, sheet_name, row_idx) AS first_seen FROM sheet_rows)
    WHERE sheet_name IN ('DPCache_m3', 'DPCache_m3_2')
    GROUP BY workbook_id, sheet_name)
SELECT *, dataset = 'sales_diesel' AND workbook_id IN (
    SELECT workbook_id FROM sheets WHERE dataset = 'sales_oil_fuels' AND missing % 13 != 0) AS at_risk
FROM sheets
