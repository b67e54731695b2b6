-- Raw test scores, one column per metric holding the mean of its non-null scores.
WITH s AS (
  SELECT dataset, model, split, tr_size, metric, CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score
  FROM run_scores WHERE "set" = 'te'
)
SELECT dataset, model, split, tr_size,
  avg(score) FILTER (WHERE metric = 'r2') AS r2,
  avg(score) FILTER (WHERE metric = 'mean_absolute_error') AS mean_absolute_error,
  avg(score) FILTER (WHERE metric = 'median_absolute_error') AS median_absolute_error,
  avg(score) FILTER (WHERE metric = 'mean_squared_error') AS mean_squared_error,
  avg(score) FILTER (WHERE metric = 'rmse') AS rmse,
  avg(score) FILTER (WHERE metric = 'spearmanr') AS spearmanr,
  avg(score) FILTER (WHERE metric = 'pearsonr') AS pearsonr,
  avg(score) FILTER (WHERE metric = 'y_avg_true') AS y_avg_true,
  avg(score) FILTER (WHERE metric = 'y_avg_pred') AS y_avg_pred
FROM s GROUP BY dataset, model, split, tr_size
