-- Trial cells whose last logged epoch equals the parsed epoch budget.
WITH l AS (SELECT run_id, tr_size, line_no, trim(line, E' \t') AS l FROM trial_params),
kv AS (SELECT run_id, tr_size, line_no, trim(l[:instr(l, ':') - 1], E' \t') AS key, trim(l[instr(l, ':') + 1:], E' \t') AS value
       FROM l WHERE length(l) > 0 AND NOT starts_with(l, '#') AND instr(l, ':') > 0),
ep AS (SELECT run_id, tr_size, CASE WHEN regexp_matches(arg_max(value, line_no), '^[+-]?[0-9]+$') THEN TRY_CAST(arg_max(value, line_no) AS BIGINT) END AS epochs FROM kv WHERE key = 'epochs'
       GROUP BY run_id, tr_size),
st AS (SELECT run_id, tr_size, max(epoch) + 1 AS epoch_stop FROM epoch_logs GROUP BY run_id, tr_size)
SELECT st.run_id, st.tr_size, st.epoch_stop::BIGINT AS epoch_stop, ep.epochs
FROM st JOIN ep USING (run_id, tr_size) WHERE ep.epochs IS NOT NULL AND st.epoch_stop = ep.epochs
