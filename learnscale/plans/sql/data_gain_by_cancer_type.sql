-- Fall of each model's mean absolute error per cancer type from its smallest to its largest training size.
WITH p AS (
  SELECT dataset, model, tr_size, cell, abs(y_true - y_pred) AS e FROM predictions
  WHERE model <> 'gbt_classifier' AND y_true IS NOT NULL AND y_pred IS NOT NULL
    AND y_true::VARCHAR NOT LIKE '%nan' AND y_pred::VARCHAR NOT LIKE '%nan'
), ends AS (
  SELECT dataset, model, min(tr_size) AS small_size, max(tr_size) AS large_size FROM p GROUP BY ALL
), t AS (
  SELECT p.*, small_size, large_size, coalesce(nullif(lower(regexp_replace(c.cancer_type, '^\s+|\s+$', '', 'g')), ''), 'unknown') AS cancer_type
  FROM p JOIN ends USING (dataset, model) LEFT JOIN cell_types c ON c.cell = p.cell
), g AS (
  SELECT dataset, model, cancer_type, small_size, large_size, count(*) FILTER (WHERE tr_size = large_size) AS n_large,
    avg(e) FILTER (WHERE tr_size = small_size) AS mae_small, avg(e) FILTER (WHERE tr_size = large_size) AS mae_large
  FROM t GROUP BY ALL
)
SELECT *, CASE WHEN mae_small <> 0 THEN 100 * (mae_small - mae_large) / mae_small END AS gain FROM g
