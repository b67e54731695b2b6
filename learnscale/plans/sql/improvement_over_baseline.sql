-- At each model's largest size, the percentage by which its median test MAE beats gbt_default's.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                                   ORDER BY written_at DESC, score DESC NULLS LAST) AS rn FROM s)
  WHERE rn = 1 AND "set" = 'te' AND metric = 'mean_absolute_error' AND score IS NOT NULL
), p AS (SELECT dataset, model, tr_size, median(score) AS y FROM c GROUP BY dataset, model, tr_size),
k AS (SELECT dataset, model, max(tr_size) AS tr_size, arg_max(y, tr_size) AS sK FROM p GROUP BY dataset, model)
SELECT k.dataset, k.model, k.tr_size, k.sK,
  CASE WHEN k.model <> 'gbt_default' THEN round_even(100 * (b.sK - k.sK) / b.sK, 2) END AS Ds
FROM k LEFT JOIN k b ON b.dataset = k.dataset AND b.model = 'gbt_default'
