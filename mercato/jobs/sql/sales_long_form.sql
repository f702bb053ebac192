-- one row per distinct series and history day
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$'))))
SELECT l.id, l.item_id, l.dept_id, l.cat_id, l.store_id, l.state_id, l.d, c.date, CAST(l.demand AS INTEGER) AS demand
FROM long l JOIN calendar c ON c.d = l.d
