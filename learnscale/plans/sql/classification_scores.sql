-- Brier, MCC, accuracy and balanced accuracy of classifier predictions per run and size.
WITH p AS (
  SELECT dataset, model, split, tr_size, y_true, y_prob, CASE WHEN y_prob > 0.5 THEN 1 ELSE 0 END AS yh
  FROM predictions
  WHERE model = 'gbt_classifier' AND y_true IS NOT NULL AND y_prob IS NOT NULL
), g AS (
  SELECT dataset, model, split, tr_size, count(*) AS n, avg((y_prob - y_true) * (y_prob - y_true)) AS brier,
    count(*) FILTER (WHERE y_true = 1 AND yh = 1)::DOUBLE AS tp, count(*) FILTER (WHERE y_true = 0 AND yh = 0)::DOUBLE AS tn,
    count(*) FILTER (WHERE y_true = 0 AND yh = 1)::DOUBLE AS fp, count(*) FILTER (WHERE y_true = 1 AND yh = 0)::DOUBLE AS fn
  FROM p GROUP BY dataset, model, split, tr_size
)
SELECT dataset, model, split, tr_size, n, brier,
  CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
       ELSE (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END AS mcc,
  (tp + tn) / n AS f1_score,
  (coalesce(tp / nullif(tp + fn, 0), 0) + coalesce(tn / nullif(tn + fp, 0), 0))
    / ((CASE WHEN tp + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END)) AS acc_blnc
FROM g
