-- Cell features projected on positions 0..31, rows with a missing element dropped.
SELECT sample, ge[1:32] AS ge FROM cell_features
WHERE len(ge) >= 32 AND len(list_filter(ge[1:32], lambda x: x IS NULL OR x::VARCHAR LIKE '%nan')) = 0
