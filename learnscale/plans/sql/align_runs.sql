-- Points (dataset, model, metric, tr_size, set) present in every run of their (dataset, model).
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND score IS NOT NULL
), per_curve AS (
  SELECT dataset, model, count(DISTINCT split) AS nc FROM c GROUP BY dataset, model
), per_point AS (
  SELECT dataset, model, metric, tr_size, "set", count(DISTINCT split) AS np FROM c
  GROUP BY dataset, model, metric, tr_size, "set"
)
SELECT c.dataset, c.model, c.split, c.tr_size, c."set", c.metric, c.score
FROM c JOIN per_point p USING (dataset, model, metric, tr_size, "set") JOIN per_curve k USING (dataset, model)
WHERE p.np = k.nc
