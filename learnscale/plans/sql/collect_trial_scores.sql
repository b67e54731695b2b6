-- Distinct trial score rows averaged per (run_id, tr_size, set, metric), dataset taken from exp.
WITH d AS (SELECT DISTINCT * FROM trial_scores)
SELECT max(exp) AS exp,
  CASE WHEN len(string_split(max(exp), '.')) >= 3 THEN string_split(max(exp), '.')[2] END AS dataset,
  run_id, tr_size, "set", metric, avg(score) AS score, count(*) AS n_values
FROM d GROUP BY run_id, tr_size, "set", metric
