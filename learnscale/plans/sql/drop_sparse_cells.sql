-- Cell feature rows whose missing share (null or NaN elements over list length + 1) is at most 0.05.
SELECT sample, ge FROM cell_features
WHERE len(list_filter(ge, lambda x: x IS NULL OR x::VARCHAR LIKE '%nan')) / (len(ge) + 1.0) <= 0.05
