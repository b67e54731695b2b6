-- Fits of the per-size minimum and maximum test MAE across runs, with the fit at twice the largest size.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL
),
ext AS (SELECT dataset, model, tr_size, min(score) AS mn, max(score) AS mx FROM c GROUP BY dataset, model, tr_size),
bp AS (SELECT dataset, model, 'min' AS band, tr_size, mn AS y FROM ext UNION ALL SELECT dataset, model, 'max', tr_size, mx FROM ext),
f_pts AS (SELECT dataset, model, band, tr_size::DOUBLE AS x, y, CASE WHEN y > 0 AND y < 1 THEN tr_size / (y * (1 - y)) END AS w
  FROM bp),
f_cnt AS (SELECT dataset, model, band, count(*) FILTER (WHERE w IS NOT NULL AND x > 0) AS n_points,
  max(x) FILTER (WHERE w IS NOT NULL AND x > 0) AS x_max FROM f_pts GROUP BY dataset, model, band),
f_ok AS (SELECT q.dataset, q.model, q.band, q.y, q.w, ln(q.x / c.x_max) AS lr FROM f_pts q JOIN f_cnt c USING (dataset, model, band)
  WHERE q.w IS NOT NULL AND q.x > 0 AND c.n_points >= 3),
f_g0 AS (SELECT c.dataset, c.model, c.band, -3.0 + CAST(t.i AS DOUBLE) * 0.009999996666666667 AS beta FROM f_cnt c CROSS JOIN range(0, 301) t(i) WHERE c.n_points >= 3),
f_s0 AS (SELECT o.dataset, o.model, o.band, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_g0 g ON g.dataset = o.dataset AND g.model = o.model AND g.band = o.band GROUP BY o.dataset, o.model, o.band, g.beta),
f_l0 AS (SELECT dataset, model, band, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_s0),
f_r0 AS (SELECT l.dataset, l.model, l.band, l.beta, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_l0 l JOIN f_ok o USING (dataset, model, band) GROUP BY l.dataset, l.model, l.band, l.beta),
f_b0 AS (SELECT dataset, model, band, arg_min(beta, (sse::FLOAT, beta)) AS beta FROM f_r0 GROUP BY dataset, model, band),
f_g1 AS (SELECT b.dataset, b.model, b.band, least(greatest(b.beta + CAST(t.i AS DOUBLE) * 9.999996666666666e-05, -3.0), -1e-06) AS beta FROM f_b0 b CROSS JOIN range(-100, 101) t(i)),
f_s1 AS (SELECT o.dataset, o.model, o.band, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_g1 g ON g.dataset = o.dataset AND g.model = o.model AND g.band = o.band GROUP BY o.dataset, o.model, o.band, g.beta),
f_l1 AS (SELECT dataset, model, band, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_s1),
f_r1 AS (SELECT l.dataset, l.model, l.band, l.beta, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_l1 l JOIN f_ok o USING (dataset, model, band) GROUP BY l.dataset, l.model, l.band, l.beta),
f_b1 AS (SELECT dataset, model, band, arg_min(beta, (sse::FLOAT, beta)) AS beta FROM f_r1 GROUP BY dataset, model, band),
f_g2 AS (SELECT b.dataset, b.model, b.band, least(greatest(b.beta + CAST(t.i AS DOUBLE) * 9.999996666666666e-07, -3.0), -1e-06) AS beta FROM f_b1 b CROSS JOIN range(-100, 101) t(i)),
f_s2 AS (SELECT o.dataset, o.model, o.band, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_g2 g ON g.dataset = o.dataset AND g.model = o.model AND g.band = o.band GROUP BY o.dataset, o.model, o.band, g.beta),
f_l2 AS (SELECT dataset, model, band, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_s2),
f_r2 AS (SELECT l.dataset, l.model, l.band, l.beta, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_l2 l JOIN f_ok o USING (dataset, model, band) GROUP BY l.dataset, l.model, l.band, l.beta),
f_b2 AS (SELECT dataset, model, band, arg_min(beta, (sse::FLOAT, beta)) AS beta FROM f_r2 GROUP BY dataset, model, band),
f_g3 AS (SELECT b.dataset, b.model, b.band, least(greatest(b.beta + CAST(t.i AS DOUBLE) * 9.999996666666667e-09, -3.0), -1e-06) AS beta FROM f_b2 b CROSS JOIN range(-100, 101) t(i)),
f_s3 AS (SELECT o.dataset, o.model, o.band, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_g3 g ON g.dataset = o.dataset AND g.model = o.model AND g.band = o.band GROUP BY o.dataset, o.model, o.band, g.beta),
f_l3 AS (SELECT dataset, model, band, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_s3),
f_r3 AS (SELECT l.dataset, l.model, l.band, l.beta, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_l3 l JOIN f_ok o USING (dataset, model, band) GROUP BY l.dataset, l.model, l.band, l.beta),
f_b3 AS (SELECT dataset, model, band, arg_min(beta, (sse::FLOAT, beta)) AS beta FROM f_r3 GROUP BY dataset, model, band),
f_sf AS (SELECT o.dataset, o.model, o.band, g.beta, sum(o.w) AS sw, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS su, sum(o.w * o.y) AS sy, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END)) AS suu, sum(o.w * (CASE WHEN abs(g.beta * o.lr) < 1e-4 THEN (g.beta * o.lr) + (g.beta * o.lr) ^ 2 / 2 + (g.beta * o.lr) ^ 3 / 6 + (g.beta * o.lr) ^ 4 / 24 ELSE exp(g.beta * o.lr) - 1 END) * o.y) AS suy, sum(o.w * o.y * o.y) AS syy FROM f_ok o JOIN f_b3 g ON g.dataset = o.dataset AND g.model = o.model AND g.band = o.band GROUP BY o.dataset, o.model, o.band, g.beta),
f_lin AS (SELECT dataset, model, band, beta, CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END AS a, sy / sw - (CASE WHEN (suu - su * su / sw) > 1e-12 * greatest(suu, 1e-300) THEN (suy - su * sy / sw) / (suu - su * su / sw) ELSE 0 END) * su / sw AS c FROM f_sf),
f_res AS (SELECT l.dataset, l.model, l.band, sum(o.w * (o.y - l.c - l.a * (CASE WHEN abs(l.beta * o.lr) < 1e-4 THEN (l.beta * o.lr) + (l.beta * o.lr) ^ 2 / 2 + (l.beta * o.lr) ^ 3 / 6 + (l.beta * o.lr) ^ 4 / 24 ELSE exp(l.beta * o.lr) - 1 END)) ^ 2) AS sse
  FROM f_lin l JOIN f_ok o USING (dataset, model, band) GROUP BY l.dataset, l.model, l.band),
f_fit AS (SELECT c.dataset, c.model, c.band, c.n_points, c.x_max, l.a * pow(c.x_max, -l.beta) AS alpha, l.beta,
  l.c - l.a AS gamma, r.sse, l.c AS fit_at_max, CASE WHEN c.n_points >= 3 THEN 'ok' ELSE 'too_few' END AS status
  FROM f_cnt c LEFT JOIN f_lin l USING (dataset, model, band) LEFT JOIN f_res r USING (dataset, model, band))
SELECT dataset, model, band, alpha, beta, gamma, sse, fit_at_max, alpha * pow(2 * x_max, beta) + gamma AS s2T FROM f_fit
