-- Gaussian kernel density (Scott bandwidth from the sample std) and fitted normal density of auc on 200 points.
WITH v AS (SELECT auc AS x FROM responses WHERE auc IS NOT NULL AND auc::VARCHAR NOT IN ('nan', '-nan', 'inf', '-inf')),
s AS (SELECT count(*) AS n, avg(x) AS m, stddev_samp(x) AS sd, stddev_pop(x) AS p, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT unnest(generate_series(0, 199)) AS j, s.* FROM s WHERE s.n >= 2 AND s.sd > 0),
pts AS (SELECT j, lo + j * (hi - lo) / 199 AS x, n, m, sd, p, sd * pow(n, -0.2) AS h FROM g)
SELECT 'auc' AS measure, pts.j::INTEGER AS j, pts.x,
  sum(exp(-0.5 * ((pts.x - v.x) / pts.h) ^ 2)) / (pts.n * pts.h * sqrt(2 * pi())) AS density,
  exp(-0.5 * ((pts.x - pts.m) / pts.p) ^ 2) / (pts.p * sqrt(2 * pi())) AS normal_density
FROM pts CROSS JOIN v
GROUP BY pts.j, pts.x, pts.n, pts.h, pts.m, pts.p
