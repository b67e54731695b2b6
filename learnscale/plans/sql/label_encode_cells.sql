-- Codes 0..k-1 of the distinct response cells in byte order.
SELECT cell, (row_number() OVER (ORDER BY cell) - 1)::INTEGER AS code FROM (SELECT DISTINCT cell FROM responses)
