-- Cells, largest response count first (ties by cell), each into the fold with the smallest total so far (ties to the lowest fold).
WITH RECURSIVE w AS (
  SELECT cell, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, cell) AS i FROM responses GROUP BY cell
), g(i, totals, cell, n_rows, fold) AS (
  SELECT 0::BIGINT, [0, 0, 0, 0, 0]::BIGINT[], NULL::VARCHAR, NULL::BIGINT, NULL::INTEGER
  UNION ALL
  SELECT w.i, list_transform(range(5), lambda j:
           g.totals[j + 1] + CASE WHEN j = list_position(g.totals, list_min(g.totals)) - 1 THEN w.n_rows ELSE 0 END),
         w.cell, w.n_rows, (list_position(g.totals, list_min(g.totals)) - 1)::INTEGER
  FROM g JOIN w ON w.i = g.i + 1
)
SELECT cell, n_rows, fold FROM g WHERE cell IS NOT NULL
