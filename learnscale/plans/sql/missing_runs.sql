-- Run cells of the dataset's size schedule without a finite test MAE.
WITH runs AS (SELECT DISTINCT dataset, model, split FROM run_scores),
sizes AS (SELECT DISTINCT dataset, tr_size FROM run_scores),
scored AS (SELECT DISTINCT dataset, model, split, tr_size FROM run_scores
           WHERE "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan')
SELECT r.dataset || '.' || r.model AS exp, r.split AS run, z.tr_size AS sz
FROM runs r JOIN sizes z USING (dataset)
WHERE NOT EXISTS (SELECT 1 FROM scored s WHERE s.dataset = r.dataset AND s.model = r.model
                  AND s.split = r.split AND s.tr_size = z.tr_size)
