-- Latest write of every score cell; ties on written_at keep the larger score, NaN is null.
WITH s AS (
  SELECT dataset, model, split, tr_size, "set", metric,
         CASE WHEN score::VARCHAR LIKE '%nan' THEN NULL ELSE score END AS score, written_at
  FROM run_scores
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, model, split, tr_size, "set", metric
                               ORDER BY written_at DESC, score DESC NULLS LAST) AS rn
  FROM s
)
SELECT dataset, model, split, tr_size, "set", metric, score, written_at FROM r WHERE rn = 1
