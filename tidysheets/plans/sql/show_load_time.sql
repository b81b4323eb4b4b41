SELECT dataset, source_id, product, unit, uf, year, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_at FROM bronze
