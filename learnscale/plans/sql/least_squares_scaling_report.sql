-- Power law fitted to the median over seeds of the least-squares learning curve; error at twice the data and data needed.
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
sizes AS (SELECT a.seed, k, ceil((a.n - a.n_te) / pow(2, k))::BIGINT AS tr_size
          FROM (SELECT DISTINCT seed, n, n_te FROM lab) a CROSS JOIN range(0, 62) t(k) WHERE pow(2, k) <= a.n - a.n_te),
tr AS (SELECT l.*, z.tr_size FROM lab l JOIN sizes z ON z.seed = l.seed
       WHERE (z.tr_size >= 100 OR z.k < 5) AND l.rank > l.n_te AND l.rank - l.n_te <= z.tr_size),
f AS (SELECT seed, tr_size, count(*) AS n_train, avg(x) AS mx, avg(y) AS my, covar_pop(x, y) AS cxy, var_pop(x) AS vx
      FROM tr GROUP BY seed, tr_size),
fit AS (SELECT seed, tr_size, n_train, CASE WHEN vx > 0 THEN cxy / vx ELSE 0.0 END AS slope, mx, my FROM f),
fit2 AS (SELECT *, my - slope * mx AS intercept FROM fit),
lc AS (SELECT f.seed::INTEGER AS seed, f.tr_size, f.n_train, f.intercept, f.slope,
  avg(abs(t.y - (f.intercept + f.slope * t.x))) AS mae, sqrt(avg((t.y - (f.intercept + f.slope * t.x)) ^ 2)) AS rmse
FROM fit2 f JOIN lab t ON t.seed = f.seed AND t.rank <= t.n_te
GROUP BY f.seed, f.tr_size, f.n_train, f.intercept, f.slope),
pts AS (SELECT 'responses' AS dataset, 'least_squares' AS model, n_train AS tr_size, median(mae) AS y FROM lc GROUP BY n_train),
f_pts AS (SELECT dataset, model, tr_size::DOUBLE AS x, y, CASE WHEN y > 0 AND y < 1 THEN tr_size / (y * (1 - y)) END AS w
  FROM pts),
f_cnt AS (SELECT dataset, model, count(*) FILTER (WHERE w IS NOT NULL AND x > 0) AS n_points,
  max(x) FILTER (WHERE w IS NOT NULL AND x > 0) AS x_max FROM f_pts GROUP BY dataset, model),
f_ok AS (SELECT q.dataset, q.model, q.y, q.w, ln(q.x / c.x_max) AS lr FROM f_pts q JOIN f_cnt c USING (dataset, model)
  WHERE q.w IS NOT NULL AND q.x > 0 AND c.n_points >= 3),
f_g0 AS (SELECT c.dataset, c.model, -3.0 + CAST(t.i AS DOUBLE) * 0.009999996666666667 AS beta FROM f_cnt c CROSS JOIN range(0, 301) t(i) WHERE c.n_points >= 3),
f_s0 AS (SELECT o.dataset, o.model, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_g0 g ON g.dataset = o.dataset AND g.model = o.model GROUP BY o.dataset, o.model, g.beta),
f_l0 AS (SELECT dataset, model, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_s0),
f_r0 AS (SELECT l.dataset, l.model, l.beta, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_l0 l JOIN f_ok o USING (dataset, model) GROUP BY l.dataset, l.model, l.beta),
f_b0 AS (SELECT dataset, model, arg_min(beta, (sse::FLOAT, beta)) AS beta FROM f_r0 GROUP BY dataset, model),
f_g1 AS (SELECT b.dataset, b.model, least(greatest(b.beta + CAST(t.i AS DOUBLE) * 9.999996666666666e-05, -3.0), -1e-06) AS beta FROM f_b0 b CROSS JOIN range(-100, 101) t(i)),
f_s1 AS (SELECT o.dataset, o.model, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_g1 g ON g.dataset = o.dataset AND g.model = o.model GROUP BY o.dataset, o.model, g.beta),
f_l1 AS (SELECT dataset, model, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_s1),
f_r1 AS (SELECT l.dataset, l.model, l.beta, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_l1 l JOIN f_ok o USING (dataset, model) GROUP BY l.dataset, l.model, l.beta),
f_b1 AS (SELECT dataset, model, arg_min(beta, (sse::FLOAT, beta)) AS beta FROM f_r1 GROUP BY dataset, model),
f_g2 AS (SELECT b.dataset, b.model, least(greatest(b.beta + CAST(t.i AS DOUBLE) * 9.999996666666666e-07, -3.0), -1e-06) AS beta FROM f_b1 b CROSS JOIN range(-100, 101) t(i)),
f_s2 AS (SELECT o.dataset, o.model, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_g2 g ON g.dataset = o.dataset AND g.model = o.model GROUP BY o.dataset, o.model, g.beta),
f_l2 AS (SELECT dataset, model, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_s2),
f_r2 AS (SELECT l.dataset, l.model, l.beta, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_l2 l JOIN f_ok o USING (dataset, model) GROUP BY l.dataset, l.model, l.beta),
f_b2 AS (SELECT dataset, model, arg_min(beta, (sse::FLOAT, beta)) AS beta FROM f_r2 GROUP BY dataset, model),
f_g3 AS (SELECT b.dataset, b.model, least(greatest(b.beta + CAST(t.i AS DOUBLE) * 9.999996666666667e-09, -3.0), -1e-06) AS beta FROM f_b2 b CROSS JOIN range(-100, 101) t(i)),
f_s3 AS (SELECT o.dataset, o.model, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_g3 g ON g.dataset = o.dataset AND g.model = o.model GROUP BY o.dataset, o.model, g.beta),
f_l3 AS (SELECT dataset, model, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_s3),
f_r3 AS (SELECT l.dataset, l.model, l.beta, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_l3 l JOIN f_ok o USING (dataset, model) GROUP BY l.dataset, l.model, l.beta),
f_b3 AS (SELECT dataset, model, arg_min(beta, (sse::FLOAT, beta)) AS beta FROM f_r3 GROUP BY dataset, model),
f_sf AS (SELECT o.dataset, o.model, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_b3 g ON g.dataset = o.dataset AND g.model = o.model GROUP BY o.dataset, o.model, g.beta),
f_lin AS (SELECT dataset, model, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_sf),
f_res AS (SELECT l.dataset, l.model, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_lin l JOIN f_ok o USING (dataset, model) GROUP BY l.dataset, l.model),
f_fit AS (SELECT c.dataset, c.model, c.n_points, c.x_max, l.a * pow(c.x_max, -l.beta) AS alpha, l.beta,
  l.c - l.a AS gamma, r.sse, l.c AS fit_at_max, CASE WHEN c.n_points >= 3 THEN 'ok' ELSE 'too_few' END AS status
  FROM f_cnt c LEFT JOIN f_lin l USING (dataset, model) LEFT JOIN f_res r USING (dataset, model)),
last AS (SELECT dataset, model, max(tr_size) AS tr_size, arg_max(y, tr_size) AS ymax FROM pts WHERE y > 0 AND y < 1
         GROUP BY dataset, model),
r AS (SELECT f.dataset, f.model, l.tr_size, f.alpha * pow(l.tr_size, f.beta) + f.gamma AS sK,
        f.alpha * pow(2.0 * l.tr_size, f.beta) + f.gamma AS s2T,
        CASE WHEN (0.9 * l.ymax - f.gamma) / f.alpha > 0 AND f.beta <> 0
             THEN pow((0.9 * l.ymax - f.gamma) / f.alpha, 1 / f.beta) END AS m
      FROM f_fit f JOIN last l USING (dataset, model) WHERE f.status = 'ok'),
rep AS (SELECT dataset, model, tr_size, sK, NULL::DOUBLE AS Ds, s2T, round_even(100 * (sK - s2T) / sK, 7) AS s2T_impv,
  CASE WHEN m IS NOT NULL AND isfinite(m) AND abs(m) < 9.2e18 THEN trunc(m)::BIGINT END AS m_func_s FROM r)
SELECT dataset, model, tr_size, sK, Ds, s2T, s2T_impv, m_func_s, m_func_s / tr_size AS m_factor FROM rep
