-- Binomial weights x / (y (1 - y)) of the fit points, null outside 0 < y < 1.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL
), p AS (SELECT dataset, model, tr_size, median(score) AS y FROM c GROUP BY dataset, model, tr_size)
SELECT dataset, model, tr_size, y, CASE WHEN y > 0 AND y < 1 THEN tr_size / (y * (1 - y)) END AS w FROM p
