-- The trial with the lowest test MAE per experiment and size, ties by run_id.
WITH d AS (SELECT DISTINCT * FROM trial_scores),
t AS (SELECT max(exp) AS exp, run_id, tr_size, avg(score) AS score FROM d
      WHERE "set" = 'te' AND metric = 'mean_absolute_error' GROUP BY run_id, tr_size)
SELECT exp, tr_size, arg_min(run_id, (score, run_id)) AS run_id, min(score) AS score
FROM t WHERE score IS NOT NULL GROUP BY exp, tr_size
