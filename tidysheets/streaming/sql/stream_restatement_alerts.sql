SELECT revision_id, year_month, source_id, product, unit, uf, old.volume AS old_volume, new.volume AS new_volume
FROM monthly new JOIN oil_values old USING (source_id, product, unit, uf, year_month)
WHERE origin = 'revision' AND new.year < year(published_at)
  AND coalesce(abs(round(new.volume - old.volume, 6)) > 0.001, true)
