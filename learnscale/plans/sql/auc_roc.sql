-- Exact ROC AUC (ties count one half) of classifier probabilities per run and size.
WITH p AS (
  SELECT dataset, model, split, tr_size, y_true, y_prob FROM predictions
  WHERE model = 'gbt_classifier' AND y_true IS NOT NULL AND y_prob IS NOT NULL
), v AS (
  SELECT dataset, model, split, tr_size, y_prob,
         count(*) FILTER (WHERE y_true = 1) AS pos, count(*) FILTER (WHERE y_true = 0) AS neg
  FROM p GROUP BY dataset, model, split, tr_size, y_prob
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY dataset, model, split, tr_size ORDER BY y_prob
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM v
), g AS (
  SELECT dataset, model, split, tr_size, sum(pos) AS n_pos, sum(neg) AS n_neg,
         sum(pos * (neg_below + 0.5 * neg)) AS u
  FROM c GROUP BY dataset, model, split, tr_size
)
SELECT dataset, model, split, tr_size, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN u / (n_pos * n_neg) END AS auc
FROM g
