-- lowest and highest daily totals, earliest date on ties
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))),
tot AS (
  SELECT c.date, CAST(COALESCE(SUM(l.demand), 0) AS BIGINT) AS total
  FROM long l JOIN calendar c ON c.d = l.d GROUP BY c.date
)
SELECT * FROM (SELECT 'min' AS kind, date, total FROM tot ORDER BY total ASC, date ASC LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'max' AS kind, date, total FROM tot ORDER BY total DESC, date ASC LIMIT 1)
