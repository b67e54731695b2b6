-- Bag union of run and trial scores aligned by column name.
SELECT dataset, model, split, NULL::VARCHAR AS run_id, NULL::VARCHAR AS exp, tr_size, "set", metric, score, written_at
FROM run_scores
UNION ALL
SELECT NULL, NULL, NULL, run_id, exp, tr_size, "set", metric, score, NULL FROM trial_scores
