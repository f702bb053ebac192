-- every template row: the mean of its series' last 30 history days (0 otherwise) in all 28 steps
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))),
m AS (SELECT id, AVG(demand) AS f FROM long WHERE CAST(substr(d, 3) AS INTEGER) BETWEEN 971 AND 1000 GROUP BY id),
v AS (
  SELECT t.id, CASE WHEN t.id LIKE '%\_validation' ESCAPE '\' THEN COALESCE(m.f, 0.0) ELSE 0.0 END AS f
  FROM forecast_template t LEFT JOIN m ON m.id = t.id
)
SELECT id, f AS F1, f AS F2, f AS F3, f AS F4, f AS F5, f AS F6, f AS F7, f AS F8, f AS F9, f AS F10,
       f AS F11, f AS F12, f AS F13, f AS F14, f AS F15, f AS F16, f AS F17, f AS F18, f AS F19, f AS F20,
       f AS F21, f AS F22, f AS F23, f AS F24, f AS F25, f AS F26, f AS F27, f AS F28
FROM v
