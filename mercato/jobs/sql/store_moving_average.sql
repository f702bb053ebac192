-- 7- and 90-day trailing means of daily store totals
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))),
tot AS (
  SELECT l.store_id, c.date, CAST(COALESCE(SUM(l.demand), 0) AS BIGINT) AS total
  FROM long l JOIN calendar c ON c.d = l.d GROUP BY l.store_id, c.date
)
SELECT store_id, date, total,
  CASE WHEN COUNT(total) OVER w7 = 7 THEN AVG(total) OVER w7 END AS ma_7,
  CASE WHEN COUNT(total) OVER w90 = 90 THEN AVG(total) OVER w90 END AS ma_90
FROM tot
WINDOW w7 AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w90 AS (PARTITION BY store_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)
