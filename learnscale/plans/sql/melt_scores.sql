-- Regression metrics of every run and size as long (metric, score) rows with set 'te'.
WITH p AS (
  SELECT dataset, model, split, tr_size, y_true, y_pred, y_true - y_pred AS e
  FROM predictions
  WHERE model <> 'gbt_classifier' AND y_true IS NOT NULL AND y_pred IS NOT NULL
    AND y_true::VARCHAR NOT LIKE '%nan' AND y_pred::VARCHAR NOT LIKE '%nan'
), g AS (
  SELECT dataset, model, split, tr_size, count(*) AS n, avg(abs(e)) AS mae, median(abs(e)) AS medae,
         avg(e * e) AS mse, avg(y_true) AS yt, avg(y_pred) AS yp, sum(e * e) AS sse,
         var_pop(y_true) * count(*) AS sst, max(abs(e)) AS max_e
  FROM p GROUP BY dataset, model, split, tr_size
), w AS (
  SELECT dataset, model, split, tr_size,
    CASE WHEN sst > 0 THEN 1 - sse / sst WHEN max_e = 0 THEN 1.0 ELSE 0.0 END AS r2,
    mae AS mean_absolute_error, medae AS median_absolute_error, mse AS mean_squared_error, sqrt(mse) AS rmse,
    yt AS y_avg_true, yp AS y_avg_pred
  FROM g
)
SELECT dataset, model, split, tr_size, 'te' AS "set", metric, score
FROM w UNPIVOT INCLUDE NULLS (score FOR metric IN (r2, mean_absolute_error, median_absolute_error,
                                                   mean_squared_error, rmse, y_avg_true, y_avg_pred))
