-- Collected test scores plus an mcc row per prediction group (true and predicted binarised at <= 0.5).
WITH p AS (
  SELECT dataset, model, split, tr_size,
    CASE WHEN y_true <= 0.5 THEN 1 ELSE 0 END AS t, CASE WHEN y_pred <= 0.5 THEN 1 ELSE 0 END AS h
  FROM predictions
  WHERE model <> 'gbt_classifier' AND y_true IS NOT NULL AND y_pred IS NOT NULL
    AND y_true::VARCHAR NOT LIKE '%nan' AND y_pred::VARCHAR NOT LIKE '%nan'
), g AS (
  SELECT dataset, model, split, tr_size,
    count(*) FILTER (WHERE t = 1 AND h = 1)::DOUBLE AS tp, count(*) FILTER (WHERE t = 0 AND h = 0)::DOUBLE AS tn,
    count(*) FILTER (WHERE t = 0 AND h = 1)::DOUBLE AS fp, count(*) FILTER (WHERE t = 1 AND h = 0)::DOUBLE AS fn
  FROM p GROUP BY dataset, model, split, tr_size
), m AS (
  SELECT dataset, model, split, tr_size, 'te' AS "set", 'mcc' AS metric,
    CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0
         ELSE (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END AS score
  FROM g
), s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te'
)
SELECT dataset, model, split, tr_size, "set", metric, score FROM c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.dataset = c.dataset AND m.model = c.model AND m.split = c.split
                  AND m.tr_size = c.tr_size AND m.metric = c.metric)
UNION ALL
SELECT * FROM m
