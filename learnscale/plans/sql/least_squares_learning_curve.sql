-- Learning curve of y = a + b x (pair mean auc on mean ec50) on md5-ordered nested prefixes, test = first tenth.
WITH it AS (
  SELECT cell, drug,
    avg(auc) FILTER (WHERE auc::VARCHAR NOT IN ('nan', '-nan', 'inf', '-inf')) AS y,
    avg(ec50) FILTER (WHERE ec50::VARCHAR NOT IN ('nan', '-nan', 'inf', '-inf')) AS x
  FROM responses GROUP BY cell, drug
), ex AS (
  SELECT s.seed, it.* FROM it CROSS JOIN (SELECT unnest([0, 1, 2]) AS seed) s WHERE x IS NOT NULL AND y IS NOT NULL
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY seed ORDER BY md5(seed::VARCHAR || ':' || cell || ':' || drug), cell, drug) AS rank,
         count(*) OVER (PARTITION BY seed) AS n
  FROM ex
), lab AS (SELECT *, ceil(n / 10.0) AS n_te FROM rk),
tr AS (SELECT l.*, z.tr_size FROM lab l JOIN (SELECT unnest([100, 200, 400, 800, 1600])::BIGINT AS tr_size) z
       ON l.rank > l.n_te AND l.rank - l.n_te <= z.tr_size),
f AS (SELECT seed, tr_size, count(*) AS n_train, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS cxy, var_pop(x) AS vx
      FROM tr GROUP BY seed, tr_size),
fit AS (SELECT seed, tr_size, n_train, CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END AS slope, mx, my FROM f),
fit2 AS (SELECT *, my - slope * mx AS intercept FROM fit)
SELECT f.seed::INTEGER AS seed, f.tr_size, f.n_train, f.intercept, f.slope,
  avg(abs(t.y - (f.intercept + f.slope * t.x))) AS mae, sqrt(avg((t.y - (f.intercept + f.slope * t.x)) ^ 2)) AS rmse
FROM fit2 f JOIN lab t ON t.seed = f.seed AND t.rank <= t.n_te
GROUP BY f.seed, f.tr_size, f.n_train, f.intercept, f.slope
