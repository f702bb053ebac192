-- runs of days without a sale that are too long for chance, given a series' share of such days since its first sale
WITH cells AS (
  SELECT id, CAST(substr(d, 3) AS INTEGER) AS k, demand
  FROM (UNPIVOT (SELECT DISTINCT * FROM store_sales) ON COLUMNS('^d_[0-9]+$') INTO NAME d VALUE demand)
),
live AS (
  SELECT *, SUM(CASE WHEN demand > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY k) AS run FROM cells
),
z AS (SELECT id, AVG(CASE WHEN demand = 0 THEN 1.0 ELSE 0.0 END) AS z FROM live WHERE run > 0 GROUP BY id),
spells AS (SELECT id, MIN(k) AS a, MAX(k) AS b, COUNT(*) AS n FROM live WHERE run > 0 AND demand = 0 GROUP BY id, run)
SELECT s.id, ca.date AS start_date, cb.date AS end_date, CAST(n AS INTEGER) AS n_days, pow(z, n) AS chance
FROM spells s JOIN z ON z.id = s.id JOIN calendar ca ON ca.d = 'd_' || a JOIN calendar cb ON cb.d = 'd_' || b
WHERE pow(z, n) < 0.001
