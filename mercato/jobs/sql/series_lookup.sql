-- full daily history of the series with the smallest id
WITH s AS (SELECT DISTINCT * FROM store_sales WHERE id = (SELECT MIN(id) FROM store_sales)),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$'))))
SELECT c.date, CAST(l.demand AS INTEGER) AS demand
FROM long l JOIN calendar c ON c.d = l.d
