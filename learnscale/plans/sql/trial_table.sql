-- One row per trial and size with argument lines: test metrics, parameter map and last epoch.
WITH d AS (SELECT DISTINCT * FROM trial_scores),
exps AS (SELECT run_id, tr_size, max(exp) AS exp FROM trial_scores GROUP BY run_id, tr_size),
w AS (SELECT run_id, tr_size,
    avg(score) FILTER (WHERE metric = 'mean_absolute_error') AS mean_absolute_error,
    avg(score) FILTER (WHERE metric = 'mean_squared_error') AS mean_squared_error,
    avg(score) FILTER (WHERE metric = 'median_absolute_error') AS median_absolute_error,
    avg(score) FILTER (WHERE metric = 'r2') AS r2
  FROM d WHERE "set" = 'te' GROUP BY run_id, tr_size),
l AS (SELECT run_id, tr_size, line_no, trim(line, E' \t') AS l FROM trial_params),
kv AS (SELECT run_id, tr_size, line_no, trim(l[:instr(l, ':') - 1], E' \t') AS key, trim(l[instr(l, ':') + 1:], E' \t') AS value
       FROM l WHERE length(l) > 0 AND NOT starts_with(l, '#') AND instr(l, ':') > 0),
hp AS (SELECT run_id, tr_size, key, arg_max(value, line_no) AS value FROM kv GROUP BY run_id, tr_size, key),
pm AS (SELECT run_id, tr_size, map_from_entries(list((key, value) ORDER BY key)) AS params FROM hp GROUP BY run_id, tr_size),
ep AS (SELECT run_id, tr_size, max(epoch) + 1 AS epoch_stop FROM epoch_logs GROUP BY run_id, tr_size)
SELECT e.run_id, e.exp, e.tr_size, w.mean_absolute_error, w.mean_squared_error, w.median_absolute_error, w.r2,
  pm.params, ep.epoch_stop::BIGINT AS epoch_stop, CASE WHEN regexp_matches(pm.params['epochs'], '^[+-]?[0-9]+$') THEN TRY_CAST(pm.params['epochs'] AS BIGINT) END AS epochs
FROM exps e JOIN pm USING (run_id, tr_size) LEFT JOIN w USING (run_id, tr_size) LEFT JOIN ep USING (run_id, tr_size)
