-- Median cleaned test MAE across runs per (dataset, model, tr_size); all sizes are in the fit part.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL
)
SELECT dataset, model, tr_size, median(score) AS y, count(*) AS n_runs, 'fit' AS part
FROM c GROUP BY dataset, model, tr_size
