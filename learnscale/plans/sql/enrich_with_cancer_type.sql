-- Every response row with its cell's trimmed, lower-cased cancer type (null when absent).
SELECT r.*, lower(trim(t.cancer_type)) AS cancer_type
FROM responses r LEFT JOIN cell_types t ON r.cell = t.cell
