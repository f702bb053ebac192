-- 30-day-mean forecast (days 943..972) scored on days 973..1000
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))
),
cells AS (SELECT id, CAST(substr(d, 3) AS INTEGER) AS day, demand FROM long),
fc AS (SELECT id, COALESCE(AVG(demand), 0) AS f FROM cells WHERE day BETWEEN 943 AND 972 GROUP BY id)
SELECT SQRT(AVG((c.demand - fc.f) * (c.demand - fc.f))) AS rmse, CAST(COUNT(*) AS BIGINT) AS n_points
FROM cells c JOIN fc USING (id)
WHERE c.day BETWEEN 973 AND 1000 AND c.demand IS NOT NULL
