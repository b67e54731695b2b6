-- Cell feature rows whose lower-cased id prefix (text before the first '.') is orca or brisk.
SELECT sample, ge FROM cell_features WHERE lower(split_part(sample, '.', 1)) IN ('orca', 'brisk')
