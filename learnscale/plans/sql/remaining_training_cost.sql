-- Per dataset and model: campaign cells in all and done, hours spent, and expected hours of the missing cells.
WITH runs AS (SELECT DISTINCT dataset, model, split FROM run_scores),
sizes AS (SELECT DISTINCT dataset, tr_size FROM run_scores),
done AS (SELECT DISTINCT dataset, model, split, tr_size FROM run_scores
         WHERE "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL AND score::VARCHAR NOT LIKE '%nan'),
missing AS (SELECT dataset, model, split, tr_size FROM runs JOIN sizes USING (dataset) EXCEPT SELECT * FROM done),
timed AS (SELECT * FROM run_times WHERE hours::VARCHAR NOT LIKE '%nan'),
latest AS (
  SELECT dataset, model, split, tr_size, hours FROM timed
  QUALIFY row_number() OVER (PARTITION BY dataset, model, split, tr_size ORDER BY finished_at DESC, hours DESC) = 1
),
expected AS (SELECT dataset, model, tr_size, avg(hours) AS hours FROM latest GROUP BY ALL),
cells AS (SELECT dataset, model, count(*) AS n_cells FROM runs JOIN sizes USING (dataset) GROUP BY ALL),
left_over AS (
  SELECT m.dataset, m.model, count(*) AS n, sum(e.hours) AS hours, count(*) FILTER (e.hours IS NULL) AS n_untimed
  FROM missing m LEFT JOIN expected e USING (dataset, model, tr_size) GROUP BY ALL
),
spent AS (SELECT dataset, model, sum(hours) AS hours FROM timed GROUP BY ALL)
SELECT c.dataset, c.model, c.n_cells, c.n_cells - coalesce(l.n, 0) AS n_done, coalesce(s.hours, 0) AS hours_spent,
       coalesce(l.hours, 0) AS hours_left, coalesce(l.n_untimed, 0) AS n_untimed
FROM cells c LEFT JOIN left_over l USING (dataset, model) LEFT JOIN spent s USING (dataset, model)
