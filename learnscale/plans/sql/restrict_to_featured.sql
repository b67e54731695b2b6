-- Responses whose cell has expression features and whose drug has descriptors, each kept once.
SELECT * FROM responses r
WHERE EXISTS (SELECT 1 FROM cell_features c WHERE c.sample = r.cell)
  AND EXISTS (SELECT 1 FROM drug_features d WHERE d.drug = r.drug)
