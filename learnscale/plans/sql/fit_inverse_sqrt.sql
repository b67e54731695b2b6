-- y = a + b / sqrt(x) by least squares weighted by x, per curve of median test MAE.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL
), p AS (SELECT dataset, model, tr_size::DOUBLE AS x, 1 / sqrt(tr_size) AS u, median(score) AS y
         FROM c GROUP BY dataset, model, tr_size),
g AS (SELECT dataset, model, count(*) AS n_points, count(DISTINCT x) AS nx, sum(x) AS sw, sum(x * u) / sum(x) AS mu,
             sum(x * y) / sum(x) AS my FROM p GROUP BY dataset, model),
r AS (SELECT g.dataset, g.model, g.n_points, g.nx, g.mu, g.my,
             sum(p.x * (p.u - g.mu) * (p.y - g.my)) / sum(p.x * (p.u - g.mu) ^ 2) AS b
      FROM p JOIN g USING (dataset, model) GROUP BY ALL)
SELECT dataset, model, n_points, CASE WHEN nx >= 2 THEN my - b * mu END AS a, CASE WHEN nx >= 2 THEN b END AS b FROM r
