-- Per experiment and size: trials with test scores, distinct values tried per key, best MAE and r2.
WITH d AS (SELECT DISTINCT * FROM trial_scores),
t AS (SELECT max(exp) AS exp, run_id, tr_size, metric, avg(score) AS score FROM d WHERE "set" = 'te'
      GROUP BY run_id, tr_size, metric),
cells AS (SELECT DISTINCT exp, run_id, tr_size FROM t),
l AS (SELECT run_id, tr_size, line_no, trim(line, E' \t') AS l FROM trial_params),
kv AS (SELECT run_id, tr_size, line_no, trim(l[:instr(l, ':') - 1], E' \t') AS key, trim(l[instr(l, ':') + 1:], E' \t') AS value
       FROM l WHERE length(l) > 0 AND NOT starts_with(l, '#') AND instr(l, ':') > 0),
hp AS (SELECT run_id, tr_size, key, arg_max(value, line_no) AS value FROM kv
       WHERE key IN ('batch_size', 'dr_rate', 'opt', 'lr') GROUP BY run_id, tr_size, key),
vals AS (SELECT c.exp, c.tr_size,
    list_sort(list(DISTINCT h.value) FILTER (WHERE h.key = 'batch_size')) AS batch_size,
    list_sort(list(DISTINCT h.value) FILTER (WHERE h.key = 'dr_rate')) AS dr_rate,
    list_sort(list(DISTINCT h.value) FILTER (WHERE h.key = 'opt')) AS opt,
    list_sort(list(DISTINCT h.value) FILTER (WHERE h.key = 'lr')) AS lr
  FROM cells c JOIN hp h USING (run_id, tr_size) GROUP BY c.exp, c.tr_size),
st AS (SELECT exp, tr_size, count(DISTINCT run_id) AS n_trials,
    min(score) FILTER (WHERE metric = 'mean_absolute_error') AS best_mae, max(score) FILTER (WHERE metric = 'r2') AS best_r2
  FROM t GROUP BY exp, tr_size)
SELECT st.exp, st.tr_size, st.n_trials, coalesce(v.batch_size, []::VARCHAR[]) AS batch_size,
  coalesce(v.dr_rate, []::VARCHAR[]) AS dr_rate, coalesce(v.opt, []::VARCHAR[]) AS opt, coalesce(v.lr, []::VARCHAR[]) AS lr,
  st.best_mae, st.best_r2
FROM st LEFT JOIN vals v USING (exp, tr_size)
