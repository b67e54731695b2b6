-- Latest training time per (run, size), then its spread across runs per (dataset, model, size).
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size
                                              ORDER BY finished_at DESC, hours DESC) AS rn FROM run_times)
  WHERE rn = 1
)
SELECT dataset, model, tr_size, count(hours) AS n_runs, sum(hours) AS total_hours, avg(hours) AS mean_hours,
       min(hours) AS min_hours, max(hours) AS max_hours
FROM l GROUP BY dataset, model, tr_size
