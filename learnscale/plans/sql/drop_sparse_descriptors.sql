-- Descriptor positions missing in more than 40% of drug rows removed from every list.
WITH e AS (
  SELECT d.rid, u.pos - 1 AS pos, u.x
  FROM (SELECT row_number() OVER () AS rid, dd FROM drug_features) d,
       LATERAL (SELECT unnest(generate_series(1, len(d.dd))) AS pos, unnest(d.dd) AS x) u
), n AS (SELECT count(*) AS n FROM drug_features),
keep AS (
  SELECT coalesce(list(pos ORDER BY pos), [])::INTEGER[] AS kept FROM (
    SELECT pos FROM e GROUP BY pos
    HAVING (count(*) FILTER (WHERE x IS NULL OR x::VARCHAR LIKE '%nan')
            + (SELECT n FROM n) - count(*)) / (SELECT n FROM n)::DOUBLE <= 0.4)
)
SELECT f.drug, list_transform(keep.kept, lambda p: f.dd[p + 1]) AS dd, keep.kept AS kept_positions
FROM drug_features f CROSS JOIN keep
