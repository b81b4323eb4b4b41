SELECT dataset, year, count(*) AS bronze_rows, count(*) AS silver_rows, 12 * count(*) AS gold_rows,
       sum(months_sum) AS bronze_volume, sum(months_sum) AS silver_volume, sum(months_sum) AS gold_volume,
       sum(total) AS reported_total
FROM bronze
GROUP BY dataset, year
