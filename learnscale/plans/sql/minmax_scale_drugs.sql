-- Each descriptor position scaled to [0, 1] by its min and max (constant positions give 0).
WITH e AS (
  SELECT u.pos, u.x
  FROM drug_features d, LATERAL (SELECT unnest(generate_series(1, len(d.dd))) AS pos, unnest(d.dd) AS x) u
  WHERE u.x IS NOT NULL AND u.x::VARCHAR NOT LIKE '%nan'
), s AS (
  SELECT list(a ORDER BY pos) AS a, list(b ORDER BY pos) AS b, list(pos ORDER BY pos) AS ps FROM (
    SELECT pos, min(x::DOUBLE) AS a, max(x::DOUBLE) AS b FROM e GROUP BY pos)
)
SELECT d.drug, list_transform(generate_series(1, len(d.dd)), lambda i:
  CASE WHEN d.dd[i] IS NULL OR d.dd[i]::VARCHAR LIKE '%nan' THEN NULL
       WHEN s.b[list_position(s.ps, i)] = s.a[list_position(s.ps, i)] THEN 0.0
       ELSE (d.dd[i] - s.a[list_position(s.ps, i)]) / (s.b[list_position(s.ps, i)] - s.a[list_position(s.ps, i)]) END) AS dd
FROM drug_features d CROSS JOIN s
