-- Typed key/value parameters from raw argument lines; a repeated key keeps its last line.
WITH l AS (
  SELECT run_id, tr_size, line_no, trim(line, E' \t') AS l FROM trial_params
), kv AS (
  SELECT run_id, tr_size, line_no, trim(l[:instr(l, ':') - 1], E' \t') AS key, trim(l[instr(l, ':') + 1:], E' \t') AS value
  FROM l WHERE length(l) > 0 AND NOT starts_with(l, '#') AND instr(l, ':') > 0
), last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, tr_size, key ORDER BY line_no DESC) AS rn FROM kv)
  WHERE rn = 1
)
SELECT run_id, tr_size, key, value,
  CASE WHEN value IN ('True', 'False') THEN 'bool'
       WHEN regexp_matches(value, '^[+-]?[0-9]+$') THEN 'int'
       WHEN regexp_matches(value, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'float'
       ELSE 'string' END AS type
FROM last
