-- Missing ratio per position of the expression ('ge') and descriptor ('dd') lists.
WITH g AS (
  SELECT 'ge' AS feature_group, ge AS v FROM cell_features
  UNION ALL SELECT 'dd', dd FROM drug_features
), n AS (SELECT feature_group, count(*) AS n_rows, max(len(v)) AS l FROM g GROUP BY feature_group),
p AS (SELECT feature_group, n_rows, unnest(generate_series(0, l - 1)) AS position FROM n),
m AS (
  SELECT g.feature_group, u.pos - 1 AS position,
         count(*) FILTER (WHERE u.x IS NOT NULL AND u.x::VARCHAR NOT LIKE '%nan') AS present
  FROM g, LATERAL (SELECT unnest(generate_series(1, len(g.v))) AS pos, unnest(g.v) AS x) u
  GROUP BY 1, 2
)
SELECT p.feature_group, p.position::INTEGER AS position, p.n_rows,
  (p.n_rows - coalesce(m.present, 0))::BIGINT AS n_missing,
  (p.n_rows - coalesce(m.present, 0)) / p.n_rows::DOUBLE AS missing_ratio,
  (p.n_rows - coalesce(m.present, 0)) = p.n_rows AS all_missing
FROM p LEFT JOIN m USING (feature_group, position)
