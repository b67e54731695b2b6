-- Cell features with missing elements set to their position's mean and never-measured positions removed.
WITH e AS (
  SELECT u.pos, avg(u.x::DOUBLE) AS m
  FROM cell_features c, LATERAL (SELECT unnest(generate_series(1, len(c.ge))) AS pos, unnest(c.ge) AS x) u
  WHERE u.x IS NOT NULL AND u.x::VARCHAR NOT LIKE '%nan' GROUP BY u.pos
), st AS (SELECT list(m ORDER BY pos) AS m, list(pos ORDER BY pos) AS ps FROM e)
SELECT c.sample, list_transform(st.ps, lambda p:
  CASE WHEN c.ge[p] IS NULL OR c.ge[p]::VARCHAR LIKE '%nan' THEN st.m[list_position(st.ps, p)]::FLOAT ELSE c.ge[p] END) AS ge
FROM cell_features c CROSS JOIN st
