-- Expression positions with at least two measured values, all equal, removed ('std' rule).
WITH e AS (
  SELECT u.pos - 1 AS pos, u.x
  FROM cell_features c, LATERAL (SELECT unnest(generate_series(1, len(c.ge))) AS pos, unnest(c.ge) AS x) u
), keep AS (
  SELECT coalesce(list(pos ORDER BY pos), [])::INTEGER[] AS kept FROM (
    SELECT pos FROM e GROUP BY pos
    HAVING NOT (count(x) FILTER (WHERE x::VARCHAR NOT LIKE '%nan') >= 2
                AND min(x) FILTER (WHERE x::VARCHAR NOT LIKE '%nan') = max(x) FILTER (WHERE x::VARCHAR NOT LIKE '%nan')))
)
SELECT c.sample, list_transform(keep.kept, lambda p: c.ge[p + 1]) AS ge, keep.kept AS kept_positions
FROM cell_features c CROSS JOIN keep
