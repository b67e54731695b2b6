-- Each expression position standardised by its mean and population std (0 or missing std counts as 1).
WITH e AS (
  SELECT u.pos, u.x
  FROM cell_features c, LATERAL (SELECT unnest(generate_series(1, len(c.ge))) AS pos, unnest(c.ge) AS x) u
  WHERE u.x IS NOT NULL AND u.x::VARCHAR NOT LIKE '%nan'
), s AS (
  SELECT list(m ORDER BY pos) AS m, list(sd ORDER BY pos) AS sd, list(pos ORDER BY pos) AS ps FROM (
    SELECT pos, avg(x::DOUBLE) AS m, CASE WHEN coalesce(stddev_pop(x::DOUBLE), 0) = 0 THEN 1.0
                                         ELSE stddev_pop(x::DOUBLE) END AS sd
    FROM e GROUP BY pos)
)
SELECT c.sample, list_transform(generate_series(1, len(c.ge)), lambda i:
  CASE WHEN c.ge[i] IS NULL OR c.ge[i]::VARCHAR LIKE '%nan' THEN NULL
       ELSE (c.ge[i] - s.m[list_position(s.ps, i)]) / s.sd[list_position(s.ps, i)] END) AS ge
FROM cell_features c CROSS JOIN s
