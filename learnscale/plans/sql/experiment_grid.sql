-- Every (dataset, model, split, tr_size) cell: runs present times their dataset's sizes, numbered, done when a finite test MAE exists.
WITH runs AS (SELECT DISTINCT dataset, model, split FROM run_scores),
sizes AS (SELECT DISTINCT dataset, tr_size FROM run_scores),
done AS (SELECT DISTINCT dataset, model, split, tr_size FROM run_scores
         WHERE "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan'),
g AS (
  SELECT r.dataset, r.model, r.split, z.tr_size, d.dataset IS NOT NULL AS done
  FROM runs r JOIN sizes z USING (dataset)
  LEFT JOIN done d ON d.dataset = r.dataset AND d.model = r.model AND d.split = r.split AND d.tr_size = z.tr_size
)
SELECT (row_number() OVER (ORDER BY dataset, model, split, tr_size) - 1)::BIGINT AS cell_id,
       dataset, model, split, tr_size, done
FROM g
