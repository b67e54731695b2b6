-- For sizes 1000, 10000, 40000, 100000: parameters of the best trial at the nearest tuned size (ties to the smaller).
WITH d AS (SELECT DISTINCT * FROM trial_scores),
t AS (SELECT max(exp) AS exp, run_id, tr_size, avg(score) AS score FROM d
      WHERE "set" = 'te' AND metric = 'mean_absolute_error' GROUP BY run_id, tr_size HAVING avg(score) IS NOT NULL),
best AS (SELECT exp, tr_size, arg_min(run_id, (score, run_id)) AS run_id FROM t GROUP BY exp, tr_size),
l AS (SELECT run_id, tr_size, line_no, trim(line, E' \t') AS l FROM trial_params),
kv AS (SELECT run_id, tr_size, line_no, trim(l[:instr(l, ':') - 1], E' \t') AS key, trim(l[instr(l, ':') + 1:], E' \t') AS value
       FROM l WHERE length(l) > 0 AND NOT starts_with(l, '#') AND instr(l, ':') > 0),
hp AS (SELECT run_id, tr_size, key, arg_max(value, line_no) AS value FROM kv GROUP BY run_id, tr_size, key),
pm AS (SELECT run_id, tr_size, map_from_entries(list((key, value) ORDER BY key)) AS params FROM hp GROUP BY run_id, tr_size),
tuned AS (SELECT b.exp, b.tr_size AS tuned_size, pm.params FROM best b JOIN pm USING (run_id, tr_size)),
req AS (SELECT unnest([1000, 10000, 40000, 100000]::BIGINT[]) AS tr_size),
pick AS (SELECT exp, r.tr_size, arg_min(tuned_size, (abs(r.tr_size - tuned_size), tuned_size)) AS tuned_size
         FROM tuned CROSS JOIN req r GROUP BY exp, r.tr_size)
SELECT p.exp, p.tr_size, p.tuned_size, t.params FROM pick p JOIN tuned t USING (exp, tuned_size)
