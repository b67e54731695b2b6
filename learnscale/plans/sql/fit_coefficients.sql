-- Estimate, standard error, t value and two-sided p value of each power-law coefficient per curve.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL
), pts AS (SELECT dataset, model, tr_size, median(score) AS y FROM c GROUP BY dataset, model, tr_size),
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
f_mom AS (SELECT f.dataset, f.model, sum(o.w * exp(f.beta * (o.lr + ln(f.x_max))) * exp(f.beta * (o.lr + ln(f.x_max)))) AS m11, sum(o.w * exp(f.beta * (o.lr + ln(f.x_max))) * (f.alpha * exp(f.beta * (o.lr + ln(f.x_max))) * (o.lr + ln(f.x_max)))) AS m12, sum(o.w * exp(f.beta * (o.lr + ln(f.x_max)))) AS m13,
  sum(o.w * (f.alpha * exp(f.beta * (o.lr + ln(f.x_max))) * (o.lr + ln(f.x_max))) * (f.alpha * exp(f.beta * (o.lr + ln(f.x_max))) * (o.lr + ln(f.x_max)))) AS m22, sum(o.w * (f.alpha * exp(f.beta * (o.lr + ln(f.x_max))) * (o.lr + ln(f.x_max)))) AS m23, sum(o.w) AS m33
  FROM f_fit f JOIN f_ok o USING (dataset, model) WHERE f.status = 'ok' GROUP BY f.dataset, f.model),
f_cof AS (SELECT *, m22 * m33 - m23 * m23 AS c11, m11 * m33 - m13 * m13 AS c22, m11 * m22 - m12 * m12 AS c33,
  m13 * m23 - m12 * m33 AS c12, m12 * m23 - m13 * m22 AS c13 FROM f_mom),
f_det AS (SELECT *, m11 * c11 + m12 * c12 + m13 * c13 AS det,
  abs(m11 * c11) + abs(m12 * c12) + abs(m13 * c13) AS dsize FROM f_cof),
f_var AS (SELECT f.*, d.c11, d.c22, d.c33, d.det,
  d.det <> 0 AND abs(d.det) > 1e-13 * d.dsize AS nonsingular,
  CASE WHEN f.n_points - 3 > 0 THEN f.sse / (f.n_points - 3) END AS s2
  FROM f_fit f JOIN f_det d USING (dataset, model)),
f_se AS (SELECT *,
  CASE WHEN nonsingular AND s2 * c11 / det > 0 THEN sqrt(s2 * c11 / det) END AS se_alpha,
  CASE WHEN nonsingular AND s2 * c22 / det > 0 THEN sqrt(s2 * c22 / det) END AS se_beta,
  CASE WHEN nonsingular AND s2 * c33 / det > 0 THEN sqrt(s2 * c33 / det) END AS se_gamma FROM f_var),
f_tv AS (SELECT *, CASE WHEN se_alpha > 0 THEN alpha / se_alpha END AS t_alpha,
  CASE WHEN se_beta > 0 THEN beta / se_beta END AS t_beta, CASE WHEN se_gamma > 0 THEN gamma / se_gamma END AS t_gamma
  FROM f_se),
f_coef AS (SELECT *, CASE WHEN t_alpha IS NULL OR n_points - 3 < 1 THEN NULL ELSE least(greatest(1 - (CASE WHEN (n_points - 3) % 2 = 1 THEN 2 / pi() * (atan(abs(t_alpha) / sqrt(n_points - 3)) + sin(atan(abs(t_alpha) / sqrt(n_points - 3))) * coalesce(list_sum(list_transform(range(0, ((n_points - 3) - 1) // 2), lambda k: cos(atan(abs(t_alpha) / sqrt(n_points - 3))) * pow(pow(cos(atan(abs(t_alpha) / sqrt(n_points - 3))), 2), k) * exp(coalesce(list_sum(list_transform(range(1, k + 1), lambda j: ln(2.0 * j / (2 * j + 1)))), 0)))), 0)) ELSE sin(atan(abs(t_alpha) / sqrt(n_points - 3))) * coalesce(list_sum(list_transform(range(0, (n_points - 3) // 2), lambda k: pow(pow(cos(atan(abs(t_alpha) / sqrt(n_points - 3))), 2), k) * exp(coalesce(list_sum(list_transform(range(1, k + 1), lambda j: ln((2.0 * j - 1) / (2 * j)))), 0)))), 0) END), 0), 1) END AS p_alpha, CASE WHEN t_beta IS NULL OR n_points - 3 < 1 THEN NULL ELSE least(greatest(1 - (CASE WHEN (n_points - 3) % 2 = 1 THEN 2 / pi() * (atan(abs(t_beta) / sqrt(n_points - 3)) + sin(atan(abs(t_beta) / sqrt(n_points - 3))) * coalesce(list_sum(list_transform(range(0, ((n_points - 3) - 1) // 2), lambda k: cos(atan(abs(t_beta) / sqrt(n_points - 3))) * pow(pow(cos(atan(abs(t_beta) / sqrt(n_points - 3))), 2), k) * exp(coalesce(list_sum(list_transform(range(1, k + 1), lambda j: ln(2.0 * j / (2 * j + 1)))), 0)))), 0)) ELSE sin(atan(abs(t_beta) / sqrt(n_points - 3))) * coalesce(list_sum(list_transform(range(0, (n_points - 3) // 2), lambda k: pow(pow(cos(atan(abs(t_beta) / sqrt(n_points - 3))), 2), k) * exp(coalesce(list_sum(list_transform(range(1, k + 1), lambda j: ln((2.0 * j - 1) / (2 * j)))), 0)))), 0) END), 0), 1) END AS p_beta,
  CASE WHEN t_gamma IS NULL OR n_points - 3 < 1 THEN NULL ELSE least(greatest(1 - (CASE WHEN (n_points - 3) % 2 = 1 THEN 2 / pi() * (atan(abs(t_gamma) / sqrt(n_points - 3)) + sin(atan(abs(t_gamma) / sqrt(n_points - 3))) * coalesce(list_sum(list_transform(range(0, ((n_points - 3) - 1) // 2), lambda k: cos(atan(abs(t_gamma) / sqrt(n_points - 3))) * pow(pow(cos(atan(abs(t_gamma) / sqrt(n_points - 3))), 2), k) * exp(coalesce(list_sum(list_transform(range(1, k + 1), lambda j: ln(2.0 * j / (2 * j + 1)))), 0)))), 0)) ELSE sin(atan(abs(t_gamma) / sqrt(n_points - 3))) * coalesce(list_sum(list_transform(range(0, (n_points - 3) // 2), lambda k: pow(pow(cos(atan(abs(t_gamma) / sqrt(n_points - 3))), 2), k) * exp(coalesce(list_sum(list_transform(range(1, k + 1), lambda j: ln((2.0 * j - 1) / (2 * j)))), 0)))), 0) END), 0), 1) END AS p_gamma FROM f_tv)
SELECT dataset, model, 'alpha' AS coef, alpha AS est, se_alpha AS se, t_alpha AS t_val, p_alpha AS p_val FROM f_coef
UNION ALL SELECT dataset, model, 'beta', beta, se_beta, t_beta, p_beta FROM f_coef
UNION ALL SELECT dataset, model, 'gamma', gamma, se_gamma, t_gamma, p_gamma FROM f_coef
