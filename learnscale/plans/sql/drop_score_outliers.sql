-- Test MAE of runs at or below median + sample std of all runs at that size.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL
), st AS (
  SELECT dataset, model, tr_size, median(score) AS med, stddev_samp(score) AS sd FROM c GROUP BY dataset, model, tr_size
)
SELECT c.dataset, c.model, c.split, c.tr_size, c.score
FROM c JOIN st USING (dataset, model, tr_size)
WHERE st.sd IS NOT NULL AND c.score <= st.med + st.sd
