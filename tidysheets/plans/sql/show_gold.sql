SELECT dataset, product, unit, uf, volume, year_month, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at, year
FROM monthly
WHERE origin = 'bronze'
