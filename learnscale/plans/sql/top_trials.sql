-- Ten trials with the lowest test MAE per training size, ties by run_id.
WITH d AS (SELECT DISTINCT * FROM trial_scores),
t AS (SELECT max(exp) AS exp, run_id, tr_size, avg(score) AS score FROM d
      WHERE "set" = 'te' AND metric = 'mean_absolute_error' GROUP BY run_id, tr_size),
r AS (SELECT *, row_number() OVER (PARTITION BY tr_size ORDER BY score, run_id) AS rank FROM t WHERE score IS NOT NULL)
SELECT tr_size, rank::INTEGER AS rank, run_id, exp, score FROM r WHERE rank <= 10
