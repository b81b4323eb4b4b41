WITH positive AS (FROM oil_values WHERE volume > 0),
trends AS (
    SELECT source_id, product, unit, uf, own.month, own.year_month, own.volume,
           if(count(*) = 13, sum(other.volume / if(abs(other.t - own.t) = 6, 24, 12)), NULL) AS trend
    FROM positive own JOIN positive other USING (source_id, product, unit, uf)
    WHERE abs(other.t - own.t) <= 6
    GROUP BY ALL),
indexes AS (
    SELECT * EXCLUDE (ratio), ratio / avg(ratio) OVER series AS season_index
    FROM (SELECT source_id, product, unit, uf, month, avg(volume / trend) AS ratio FROM trends GROUP BY ALL)
    WINDOW series AS (PARTITION BY source_id, product, unit, uf)
    QUALIFY count(ratio) OVER series = 12)
SELECT source_id, product, unit, uf, year_month, volume, trend, season_index, volume / season_index AS adjusted
FROM trends JOIN indexes USING (source_id, product, unit, uf, month)
