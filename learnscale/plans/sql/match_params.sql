-- Trial cells whose parameters equal {opt: adam, batchnorm: True} on every key they define.
WITH l AS (SELECT run_id, tr_size, line_no, trim(line, E' \t') AS l FROM trial_params),
kv AS (SELECT run_id, tr_size, line_no, trim(l[:instr(l, ':') - 1], E' \t') AS key, trim(l[instr(l, ':') + 1:], E' \t') AS value
       FROM l WHERE length(l) > 0 AND NOT starts_with(l, '#') AND instr(l, ':') > 0),
hp AS (SELECT run_id, tr_size, key, arg_max(value, line_no) AS value FROM kv GROUP BY run_id, tr_size, key),
bad AS (SELECT DISTINCT run_id, tr_size FROM hp
        WHERE (key = 'opt' AND value <> 'adam') OR (key = 'batchnorm' AND value <> 'True'))
SELECT DISTINCT run_id, tr_size FROM trial_params c
WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.run_id = c.run_id AND b.tr_size = c.tr_size)
