-- mean daily sales per series by weekday (Monday 0), month and year
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))),
dated AS (SELECT l.id, l.demand, c.date FROM long l JOIN calendar c ON c.d = l.d)
SELECT id, 'weekday' AS grain, CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS value, AVG(demand) AS mean_demand
FROM dated GROUP BY id, value
UNION ALL
SELECT id, 'month' AS grain, CAST(month(date) AS INTEGER) AS value, AVG(demand) AS mean_demand FROM dated GROUP BY id, value
UNION ALL
SELECT id, 'year' AS grain, CAST(year(date) AS INTEGER) AS value, AVG(demand) AS mean_demand FROM dated GROUP BY id, value
