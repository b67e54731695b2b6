-- Pearson and Spearman (average ranks for ties) correlations per run and size.
WITH p AS (
  SELECT dataset, model, split, tr_size, y_true, y_pred
  FROM predictions
  WHERE model <> 'gbt_classifier' AND y_true IS NOT NULL AND y_pred IS NOT NULL
    AND y_true::VARCHAR NOT LIKE '%nan' AND y_pred::VARCHAR NOT LIKE '%nan'
), r AS (
  SELECT *,
    rank() OVER (PARTITION BY dataset, model, split, tr_size ORDER BY y_true)
      + (count(*) OVER (PARTITION BY dataset, model, split, tr_size, y_true) - 1) / 2.0 AS rt,
    rank() OVER (PARTITION BY dataset, model, split, tr_size ORDER BY y_pred)
      + (count(*) OVER (PARTITION BY dataset, model, split, tr_size, y_pred) - 1) / 2.0 AS rp
  FROM p
), g AS (
  SELECT dataset, model, split, tr_size, count(*) AS n,
    covar_pop(y_true, y_pred) AS c, stddev_pop(y_true) AS st, stddev_pop(y_pred) AS sp,
    covar_pop(rt, rp) AS rc, stddev_pop(rt) AS rst, stddev_pop(rp) AS rsp
  FROM r GROUP BY dataset, model, split, tr_size
)
SELECT dataset, model, split, tr_size, n,
  CASE WHEN n >= 2 AND st > 0 AND sp > 0 THEN c / (st * sp) END AS pearsonr,
  CASE WHEN n >= 2 AND rst > 0 AND rsp > 0 THEN rc / (rst * rsp) END AS spearmanr
FROM g
