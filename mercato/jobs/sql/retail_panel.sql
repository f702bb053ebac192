-- long panel: history days (train) and the first horizon from the form (test1), with calendar and prices
WITH s AS (SELECT DISTINCT * FROM store_sales),
hist AS (
  SELECT id, item_id, dept_id, cat_id, store_id, state_id, CAST(substr(d, 3) AS INTEGER) AS day, demand, 'train' AS part
  FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))
),
form AS (
  SELECT id, CAST(substr(f, 2) AS INTEGER) + 1000 AS day, v AS demand FROM
  (SELECT * FROM forecast_template WHERE id LIKE '%\_validation' ESCAPE '\')
  UNPIVOT INCLUDE NULLS (v FOR f IN (COLUMNS('^F[0-9]+$')))
),
horizon AS (
  SELECT s.id, s.item_id, s.dept_id, s.cat_id, s.store_id, s.state_id, k.day, form.demand, 'test1' AS part
  FROM s, range(1001, 1029) k(day)
  LEFT JOIN form ON form.id = s.id AND form.day = k.day
),
pr AS (SELECT store_id, item_id, wm_yr_wk, MAX(sell_price) AS sell_price FROM item_prices GROUP BY ALL),
panel AS (SELECT * FROM hist UNION ALL SELECT * FROM horizon)
SELECT p.id, p.item_id, p.dept_id, p.cat_id, p.store_id, p.state_id, CAST(p.demand AS INTEGER) AS demand, p.part,
       c.date, c.wm_yr_wk, c.event_name_1, c.event_type_1, c.event_name_2, c.event_type_2, c.snap_ax, c.snap_bq, c.snap_cz,
       pr.sell_price
FROM panel p
JOIN calendar c ON CAST(substr(c.d, 3) AS INTEGER) = p.day
LEFT JOIN pr ON pr.store_id = p.store_id AND pr.item_id = p.item_id AND pr.wm_yr_wk = c.wm_yr_wk
