-- Positions of each response's cell and drug indicators in the ids-only design matrix.
WITH c AS (SELECT cell, row_number() OVER (ORDER BY cell) - 1 AS code FROM (SELECT DISTINCT cell FROM responses)),
d AS (SELECT drug, row_number() OVER (ORDER BY drug) - 1 AS code FROM (SELECT DISTINCT drug FROM responses)),
k AS (SELECT (SELECT count(*) FROM c) AS kc, (SELECT count(*) FROM d) AS kd)
SELECT r.cell, r.drug, c.code::INTEGER AS cell_pos, (k.kc + d.code)::INTEGER AS drug_pos, (k.kc + k.kd)::INTEGER AS width
FROM responses r JOIN c ON r.cell = c.cell JOIN d ON r.drug = d.drug CROSS JOIN k
