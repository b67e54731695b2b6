-- Clean responses joined to mean-imputed expression lists and zero-filled descriptor lists.
WITH r AS (
  SELECT lower(source) AS source, cell, drug,
    CASE WHEN auc::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE auc END AS auc,
    CASE WHEN auc1::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE auc1 END AS auc1,
    CASE WHEN ec50::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE ec50 END AS ec50,
    CASE WHEN ec50se::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE ec50se END AS ec50se,
    CASE WHEN r2fit::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE r2fit END AS r2fit,
    CASE WHEN einf::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE einf END AS einf,
    CASE WHEN ic50::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE ic50 END AS ic50,
    CASE WHEN hs::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE hs END AS hs,
    CASE WHEN aac1::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE aac1 END AS aac1,
    CASE WHEN dss1::VARCHAR IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE dss1 END AS dss1
  FROM responses WHERE r2fit IS NULL OR NOT (r2fit <= 0.3)
), rl AS (SELECT *, CASE WHEN auc IS NULL THEN NULL WHEN auc <= 0.5 THEN 1 ELSE 0 END::BIGINT AS auc_bin FROM r),
e AS (
  SELECT u.pos, avg(u.x::DOUBLE) AS m
  FROM cell_features c, LATERAL (SELECT unnest(generate_series(1, len(c.ge))) AS pos, unnest(c.ge) AS x) u
  WHERE u.x IS NOT NULL AND u.x::VARCHAR NOT LIKE '%nan' GROUP BY u.pos
), st AS (SELECT list(m ORDER BY pos) AS m, list(pos ORDER BY pos) AS ps FROM e),
cells AS (
  SELECT c.sample AS cell, list_transform(st.ps, lambda p:
    CASE WHEN c.ge[p] IS NULL OR c.ge[p]::VARCHAR LIKE '%nan' THEN st.m[list_position(st.ps, p)]::FLOAT ELSE c.ge[p] END) AS ge
  FROM cell_features c CROSS JOIN st
), drugs AS (
  SELECT drug, list_transform(dd, lambda x: CASE WHEN x IS NULL OR x::VARCHAR LIKE '%nan' THEN 0.0::FLOAT ELSE x END) AS dd
  FROM drug_features
)
SELECT rl.source, rl.cell, rl.drug, auc, auc1, ec50, ec50se, r2fit, einf, ic50, hs, aac1, dss1, auc_bin, cells.ge, drugs.dd
FROM rl JOIN cells ON rl.cell = cells.cell JOIN drugs ON rl.drug = drugs.drug
