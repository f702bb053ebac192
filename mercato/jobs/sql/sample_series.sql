-- twenty series with the lowest seeded hash of their id, full history
WITH ids AS (
  SELECT id FROM (SELECT DISTINCT id FROM store_sales)
  ORDER BY ('0x' || substr(md5(id || '529'), 1, 8))::BIGINT, id LIMIT 20
),
s AS (SELECT DISTINCT * FROM store_sales WHERE id IN (SELECT id FROM ids)),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$'))))
SELECT l.id, c.date, CAST(l.demand AS INTEGER) AS demand
FROM long l JOIN calendar c ON c.d = l.d
