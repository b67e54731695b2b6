-- Ten log-spaced training sizes per dataset between its smallest and largest recorded size, ends exact.
WITH b AS (SELECT dataset, min(tr_size) AS lo, max(tr_size) AS hi FROM run_scores GROUP BY dataset),
s AS (SELECT dataset, lo, hi, unnest(generate_series(0, 9)) AS step FROM b)
SELECT dataset, step::INTEGER AS step,
  CASE WHEN step = 0 THEN lo WHEN step = 9 THEN hi ELSE floor(lo * pow(hi / lo::DOUBLE, step / 9.0))::BIGINT END AS tr_size
FROM s
