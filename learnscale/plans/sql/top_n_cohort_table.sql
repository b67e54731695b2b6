-- Distinct responses of the six most screened cancer types whose drug has descriptors, r2fit <= 0 dropped.
WITH rows AS (SELECT DISTINCT * FROM responses),
types AS (SELECT cell, lower(trim(cancer_type)) AS cancer_type FROM cell_types WHERE cancer_type IS NOT NULL),
pairs AS (SELECT cell, count(*) AS np FROM (SELECT DISTINCT cell, drug FROM rows) GROUP BY cell),
w AS (SELECT t.cancer_type, sum(coalesce(p.np, 1)) AS weight FROM types t LEFT JOIN pairs p USING (cell) GROUP BY 1),
kept AS (SELECT cancer_type FROM (SELECT *, row_number() OVER (ORDER BY weight DESC, cancer_type) AS rk FROM w) WHERE rk <= 6)
SELECT r.*, t.cancer_type
FROM rows r JOIN types t ON r.cell = t.cell
WHERE t.cancer_type IN (SELECT cancer_type FROM kept)
  AND r.drug IN (SELECT drug FROM drug_features)
  AND (r.r2fit IS NULL OR NOT (r.r2fit <= 0))
