-- Leaves out created_at, which is the time of the run.
SELECT product, unit, uf, volume, year_month, year
FROM monthly
WHERE origin = 'bronze' AND dataset = 'sales_diesel'
