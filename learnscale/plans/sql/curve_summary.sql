-- Spread of non-null cleaned scores across runs per (dataset, model, set, metric, tr_size).
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s) WHERE rn = 1
)
SELECT dataset, model, "set", metric, tr_size, count(score) AS n, avg(score) AS mean, median(score) AS median,
       min(score) AS min, max(score) AS max, stddev_samp(score) AS std_samp, stddev_pop(score) AS std_pop
FROM c WHERE score IS NOT NULL
GROUP BY dataset, model, "set", metric, tr_size
