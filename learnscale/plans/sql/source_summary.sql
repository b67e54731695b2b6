-- Rows and exact distinct cells and drugs per lower-cased source, plus a total row of the per-source sums.
WITH g AS (
  SELECT lower(source) AS source, count(*) AS n_rows, count(DISTINCT cell) AS n_cells, count(DISTINCT drug) AS n_drugs
  FROM responses GROUP BY lower(source)
)
SELECT * FROM g
UNION ALL
SELECT 'total', sum(n_rows)::BIGINT, sum(n_cells)::BIGINT, sum(n_drugs)::BIGINT FROM g
