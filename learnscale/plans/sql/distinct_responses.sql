-- Exact distinct response rows (null equals null, NaN equals NaN).
SELECT DISTINCT * FROM responses
