SELECT stage, access, year, count(*) AS row_count, count(*) - count(volume) AS null_volumes, sum(volume) AS volume
FROM (SELECT *, unnest(['path', 'name']) AS access
      FROM (SELECT *, unnest(if(origin = 'current', ['reloaded'], ['loaded', 'stopped', 'rolled_back'])) AS stage
            FROM monthly
            WHERE dataset = 'sales_oil_fuels' AND (origin = 'bronze' OR origin = 'current' AND keyed)))
GROUP BY ALL
