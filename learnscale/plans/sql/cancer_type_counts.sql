-- Response rows per normalised cancer type, ranked largest first, ties by type.
WITH g AS (
  SELECT lower(trim(t.cancer_type)) AS cancer_type, count(*) AS n_responses
  FROM responses r JOIN cell_types t ON r.cell = t.cell
  WHERE t.cancer_type IS NOT NULL
  GROUP BY 1
)
SELECT cancer_type, n_responses, row_number() OVER (ORDER BY n_responses DESC, cancer_type)::INTEGER AS rank FROM g
