-- y = a x^b per curve by an unweighted line through (ln x, ln y) of the median test MAE points.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL
), p AS (SELECT dataset, model, tr_size, median(score) AS y FROM c GROUP BY dataset, model, tr_size)
SELECT dataset, model, count(*) AS n_points,
  CASE WHEN count(DISTINCT tr_size) >= 2 THEN exp(regr_intercept(ln(y), ln(tr_size))) END AS a,
  CASE WHEN count(DISTINCT tr_size) >= 2 THEN regr_slope(ln(y), ln(tr_size)) END AS b
FROM p WHERE y > 0 GROUP BY dataset, model
