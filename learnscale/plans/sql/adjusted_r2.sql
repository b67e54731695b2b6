-- Adjusted r2 of regression predictions for p = 104 features.
WITH p AS (
  SELECT dataset, model, split, tr_size, y_true, y_pred, y_true - y_pred AS e
  FROM predictions
  WHERE model <> 'gbt_classifier' AND y_true IS NOT NULL AND y_pred IS NOT NULL
    AND y_true::VARCHAR NOT LIKE '%nan' AND y_pred::VARCHAR NOT LIKE '%nan'
), g AS (
  SELECT dataset, model, split, tr_size, count(*) AS n, sum(e * e) AS sse, var_pop(y_true) * count(*) AS sst,
         max(abs(e)) AS max_e
  FROM p GROUP BY dataset, model, split, tr_size
), r AS (
  SELECT *, CASE WHEN sst > 0 THEN 1 - sse / sst WHEN max_e = 0 THEN 1.0 ELSE 0.0 END AS r2 FROM g
)
SELECT dataset, model, split, tr_size, n, r2,
  CASE WHEN n - 104 - 1 > 0 THEN 1 - (1 - r2) * (n - 1) / (n - 104 - 1) END AS adjusted_r2
FROM r
