-- daily totals over distinct series joined one-to-one to the calendar
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))),
tot AS (SELECT d, CAST(COALESCE(SUM(demand), 0) AS BIGINT) AS total_demand FROM long GROUP BY d)
SELECT t.d, c.date, c.weekday, t.total_demand
FROM tot t JOIN calendar c ON c.d = t.d
