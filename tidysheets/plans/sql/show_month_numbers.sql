SELECT dataset, ['jan', 'fev', 'mar', 'abr', 'mai', 'jun', 'jul', 'ago', 'set', 'out', 'nov', 'dez'][month] AS name,
       month, sum(volume) AS volume
FROM monthly
WHERE origin = 'bronze'
GROUP BY ALL
