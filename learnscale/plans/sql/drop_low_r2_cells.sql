-- Score cells whose run's r2 at that size and set is non-null and above 0.3, with all metrics.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s) WHERE rn = 1
), good AS (
  SELECT dataset, model, split, tr_size, "set" FROM c WHERE metric = 'r2' AND score IS NOT NULL AND score > 0.3
)
SELECT c.dataset, c.model, c.split, c.tr_size, c."set", c.metric, c.score
FROM c JOIN good USING (dataset, model, split, tr_size, "set")
