-- 100 equal-width bins of every finite response measure per lower-cased source, empty bins included.
WITH v AS (
  SELECT measure, lower(source) AS source, x FROM (
    UNPIVOT (SELECT source, auc, auc1, ec50, ec50se, r2fit, einf, ic50, hs, aac1, dss1 FROM responses)
    ON auc, auc1, ec50, ec50se, r2fit, einf, ic50, hs, aac1, dss1 INTO NAME measure VALUE x)
  WHERE x::VARCHAR NOT IN ('nan', '-nan', 'inf', '-inf')
), r AS (SELECT measure, source, min(x) AS lo, max(x) AS hi FROM v GROUP BY measure, source),
b AS (
  SELECT v.measure, v.source,
    CASE WHEN r.hi = r.lo THEN 1 ELSE least(floor((v.x - r.lo) / ((r.hi - r.lo) / 100)) + 1, 100) END AS bin
  FROM v JOIN r USING (measure, source)
), c AS (SELECT measure, source, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (SELECT measure, source, lo, hi, unnest(generate_series(1, 100)) AS bin FROM r)
SELECT g.measure, g.source, g.bin::INTEGER AS bin, g.lo + (g.bin - 1) * (g.hi - g.lo) / 100 AS bin_lo,
       g.lo + g.bin * (g.hi - g.lo) / 100 AS bin_hi, coalesce(c.n, 0) AS n_values
FROM g LEFT JOIN c USING (measure, source, bin)
