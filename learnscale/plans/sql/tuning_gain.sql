-- Gain of the largest-subset tuned curve over the default trial (the smallest run_id) at shared sizes.
WITH d AS (SELECT DISTINCT * FROM trial_scores),
t AS (SELECT max(exp) AS exp, run_id, tr_size, avg(score) AS score FROM d
      WHERE "set" = 'te' AND metric = 'mean_absolute_error' GROUP BY run_id, tr_size HAVING avg(score) IS NOT NULL),
best AS (SELECT exp, tr_size, arg_min(run_id, (score, run_id)) AS run_id FROM t GROUP BY exp, tr_size),
winner AS (SELECT exp, arg_max(run_id, tr_size) AS wr, max(tr_size) AS wt FROM best GROUP BY exp),
l AS (SELECT run_id, tr_size, line_no, trim(line, E' \t') AS l FROM trial_params),
kv AS (SELECT run_id, tr_size, line_no, trim(l[:instr(l, ':') - 1], E' \t') AS key, trim(l[instr(l, ':') + 1:], E' \t') AS value
       FROM l WHERE length(l) > 0 AND NOT starts_with(l, '#') AND instr(l, ':') > 0),
hp AS (SELECT run_id, tr_size, key, arg_max(value, line_no) AS value FROM kv
       WHERE key IN ('dr_rate', 'opt', 'lr', 'batchnorm', 'batch_size') GROUP BY run_id, tr_size, key),
wp AS (SELECT w.exp, h.key, h.value FROM winner w JOIN hp h ON h.run_id = w.wr AND h.tr_size = w.wt),
cand AS (SELECT t.* FROM t WHERE t.exp IN (SELECT exp FROM winner)),
bad AS (SELECT DISTINCT c.exp, c.run_id, c.tr_size FROM cand c JOIN hp h ON h.run_id = c.run_id AND h.tr_size = c.tr_size
        LEFT JOIN wp ON wp.exp = c.exp AND wp.key = h.key WHERE wp.value IS NULL OR wp.value <> h.value),
tuned AS (SELECT c.exp, c.tr_size, min(c.score) AS tuned_score FROM cand c
          WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.exp = c.exp AND b.run_id = c.run_id AND b.tr_size = c.tr_size)
          GROUP BY c.exp, c.tr_size),
dflt AS (SELECT exp, tr_size, score AS default_score FROM t WHERE run_id = (SELECT min(run_id) FROM d))
SELECT d.exp, d.tr_size, d.default_score, t.tuned_score, 100 * (d.default_score - t.tuned_score) / d.default_score AS gain
FROM dflt d JOIN tuned t USING (exp, tr_size)
