-- 20 equal-width bins of ln(1 + price) per category, empty bins included
WITH ic AS (SELECT DISTINCT item_id, cat_id FROM store_sales),
v AS (SELECT ic.cat_id, ln(1 + p.sell_price) AS v
      FROM (SELECT DISTINCT * FROM item_prices WHERE sell_price IS NOT NULL) p JOIN ic ON ic.item_id = p.item_id),
r AS (SELECT cat_id, MIN(v) AS lo, MAX(v) AS hi FROM v GROUP BY cat_id),
b AS (SELECT v.cat_id, CASE WHEN r.hi = r.lo THEN 1 ELSE LEAST(CAST(floor(20 * (v.v - r.lo) / (r.hi - r.lo)) AS INTEGER) + 1, 20) END AS bin
      FROM v JOIN r USING (cat_id)),
grid AS (SELECT r.cat_id, r.lo, r.hi, CAST(g.bin AS INTEGER) AS bin FROM r, range(1, 21) g(bin))
SELECT grid.cat_id, grid.bin, grid.lo + (grid.bin - 1) * (grid.hi - grid.lo) / 20 AS lower,
       grid.lo + grid.bin * (grid.hi - grid.lo) / 20 AS upper,
       CAST((SELECT COUNT(*) FROM b WHERE b.cat_id = grid.cat_id AND b.bin = grid.bin) AS BIGINT) AS n
FROM grid
