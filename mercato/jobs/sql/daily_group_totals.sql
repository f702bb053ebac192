-- daily totals per category and per store over distinct series
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))),
dated AS (SELECT l.*, c.date FROM long l JOIN calendar c ON c.d = l.d)
SELECT 'cat' AS grain, cat_id AS group_id, date, CAST(COALESCE(SUM(demand), 0) AS BIGINT) AS total
FROM dated GROUP BY cat_id, date
UNION ALL
SELECT 'store' AS grain, store_id AS group_id, date, CAST(COALESCE(SUM(demand), 0) AS BIGINT) AS total
FROM dated GROUP BY store_id, date
