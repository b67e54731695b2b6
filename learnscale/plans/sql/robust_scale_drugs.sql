-- Each descriptor position centred on its median and divided by its interpolated interquartile range.
WITH e AS (
  SELECT u.pos, u.x
  FROM drug_features d, LATERAL (SELECT unnest(generate_series(1, len(d.dd))) AS pos, unnest(d.dd) AS x) u
  WHERE u.x IS NOT NULL AND u.x::VARCHAR NOT LIKE '%nan'
), s AS (
  SELECT list(q2 ORDER BY pos) AS q2, list(iqr ORDER BY pos) AS iqr, list(pos ORDER BY pos) AS ps FROM (
    SELECT pos, quantile_cont(x::DOUBLE, 0.5) AS q2,
      CASE WHEN quantile_cont(x::DOUBLE, 0.75) = quantile_cont(x::DOUBLE, 0.25) THEN 1.0
           ELSE quantile_cont(x::DOUBLE, 0.75) - quantile_cont(x::DOUBLE, 0.25) END AS iqr
    FROM e GROUP BY pos)
)
SELECT d.drug, list_transform(generate_series(1, len(d.dd)), lambda i:
  CASE WHEN d.dd[i] IS NULL OR d.dd[i]::VARCHAR LIKE '%nan' THEN NULL
       ELSE (d.dd[i] - s.q2[list_position(s.ps, i)]) / s.iqr[list_position(s.ps, i)] END) AS dd
FROM drug_features d CROSS JOIN s
