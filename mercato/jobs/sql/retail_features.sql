-- the forecaster's feature table: codes, lags, rolling demand moments, price changes and date parts
WITH ids AS (
  SELECT 'item_id' AS column_name, item_id AS value FROM store_sales
  UNION SELECT 'dept_id', dept_id FROM store_sales
  UNION SELECT 'cat_id', cat_id FROM store_sales
  UNION SELECT 'store_id', store_id FROM store_sales
  UNION SELECT 'state_id', state_id FROM store_sales
),
days AS (SELECT * FROM calendar WHERE CAST(substr(d, 3) AS INTEGER) BETWEEN 1 AND 1028),
ev AS (
  SELECT 'event_name_1' AS column_name, COALESCE(event_name_1, 'unknown') AS value FROM days
  UNION SELECT 'event_type_1', COALESCE(event_type_1, 'unknown') FROM days
  UNION SELECT 'event_name_2', COALESCE(event_name_2, 'unknown') FROM days
  UNION SELECT 'event_type_2', COALESCE(event_type_2, 'unknown') FROM days
),
allv AS (SELECT * FROM ids UNION SELECT * FROM ev),
codes AS (
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY CAST(value AS BLOB)) - 1 AS INTEGER) AS code
FROM allv
),
s AS (SELECT DISTINCT * FROM store_sales),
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
panel AS (SELECT * FROM hist UNION ALL SELECT * FROM horizon),
panel_rows AS (
SELECT p.id, p.item_id, p.dept_id, p.cat_id, p.store_id, p.state_id, CAST(p.demand AS INTEGER) AS demand, p.part,
       c.date, c.wm_yr_wk, c.event_name_1, c.event_type_1, c.event_name_2, c.event_type_2, c.snap_ax, c.snap_bq, c.snap_cz,
       pr.sell_price
FROM panel p
JOIN calendar c ON CAST(substr(c.d, 3) AS INTEGER) = p.day
LEFT JOIN pr ON pr.store_id = p.store_id AND pr.item_id = p.item_id AND pr.wm_yr_wk = c.wm_yr_wk
),
f AS (
  SELECT p.id, p.date, p.part, p.demand,
    (SELECT code FROM codes WHERE column_name = 'item_id' AND value = COALESCE(p.item_id, 'unknown')) AS item_id, (SELECT code FROM codes WHERE column_name = 'dept_id' AND value = COALESCE(p.dept_id, 'unknown')) AS dept_id, (SELECT code FROM codes WHERE column_name = 'cat_id' AND value = COALESCE(p.cat_id, 'unknown')) AS cat_id,
    (SELECT code FROM codes WHERE column_name = 'store_id' AND value = COALESCE(p.store_id, 'unknown')) AS store_id, (SELECT code FROM codes WHERE column_name = 'state_id' AND value = COALESCE(p.state_id, 'unknown')) AS state_id,
    (SELECT code FROM codes WHERE column_name = 'event_name_1' AND value = COALESCE(p.event_name_1, 'unknown')) AS event_name_1, (SELECT code FROM codes WHERE column_name = 'event_type_1' AND value = COALESCE(p.event_type_1, 'unknown')) AS event_type_1,
    (SELECT code FROM codes WHERE column_name = 'event_name_2' AND value = COALESCE(p.event_name_2, 'unknown')) AS event_name_2, (SELECT code FROM codes WHERE column_name = 'event_type_2' AND value = COALESCE(p.event_type_2, 'unknown')) AS event_type_2,
    p.snap_ax, p.snap_bq, p.snap_cz, p.sell_price
  FROM panel_rows p
),
w AS (
  SELECT *,
    CAST(LAG(demand, 28) OVER (PARTITION BY id ORDER BY date) AS DOUBLE) AS lag_t28,
    CAST(LAG(demand, 29) OVER (PARTITION BY id ORDER BY date) AS DOUBLE) AS lag_t29,
    CAST(LAG(demand, 30) OVER (PARTITION BY id ORDER BY date) AS DOUBLE) AS lag_t30,
    CASE WHEN COUNT(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) = 7 THEN AVG(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) END AS rolling_mean_t7, CASE WHEN COUNT(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) = 7 THEN STDDEV_SAMP(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 34 PRECEDING AND 28 PRECEDING) END AS rolling_std_t7, CASE WHEN COUNT(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) = 30 THEN AVG(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) END AS rolling_mean_t30, CASE WHEN COUNT(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 117 PRECEDING AND 28 PRECEDING) = 90 THEN AVG(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 117 PRECEDING AND 28 PRECEDING) END AS rolling_mean_t90, CASE WHEN COUNT(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 207 PRECEDING AND 28 PRECEDING) = 180 THEN AVG(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 207 PRECEDING AND 28 PRECEDING) END AS rolling_mean_t180,
    CASE WHEN COUNT(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) = 30 THEN STDDEV_SAMP(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) END AS rolling_std_t30, CASE WHEN COUNT(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) = 30 THEN CASE WHEN MIN(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) = MAX(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) THEN 0.0 ELSE SKEWNESS(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) END END AS rolling_skew_t30, CASE WHEN COUNT(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) = 30 THEN CASE WHEN MIN(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) = MAX(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) THEN -3.0 ELSE KURTOSIS(demand) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 57 PRECEDING AND 28 PRECEDING) END END AS rolling_kurt_t30,
    LAG(sell_price, 1) OVER (PARTITION BY id ORDER BY date) AS prev_price,
    CASE WHEN COUNT(sell_price) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING) = 365 THEN MAX(sell_price) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING) END AS prev_max,
    CASE WHEN COUNT(sell_price) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7 THEN STDDEV_SAMP(sell_price) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS rolling_price_std_t7, CASE WHEN COUNT(sell_price) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN STDDEV_SAMP(sell_price) OVER (PARTITION BY id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS rolling_price_std_t30
  FROM f
)
SELECT id, date, part, CAST(demand AS INTEGER) AS demand, CAST(item_id AS INTEGER) AS item_id, CAST(dept_id AS INTEGER) AS dept_id,
  CAST(cat_id AS INTEGER) AS cat_id, CAST(store_id AS INTEGER) AS store_id, CAST(state_id AS INTEGER) AS state_id,
  CAST(event_name_1 AS INTEGER) AS event_name_1, CAST(event_type_1 AS INTEGER) AS event_type_1,
  CAST(event_name_2 AS INTEGER) AS event_name_2, CAST(event_type_2 AS INTEGER) AS event_type_2,
  snap_ax, snap_bq, snap_cz, sell_price, lag_t28, lag_t29, lag_t30,
  rolling_mean_t7, rolling_std_t7, rolling_mean_t30, rolling_mean_t90, rolling_mean_t180, rolling_std_t30,
  rolling_skew_t30, rolling_kurt_t30,
  CASE WHEN prev_price IS NULL OR prev_price = 0 THEN NULL ELSE (prev_price - sell_price) / prev_price END AS price_change_t1,
  CASE WHEN prev_max IS NULL OR prev_max = 0 THEN NULL ELSE (prev_max - sell_price) / prev_max END AS price_change_t365,
  rolling_price_std_t7, rolling_price_std_t30,
  CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week,
  CAST(day(date) AS INTEGER) AS day, CAST((dayofweek(date) + 6) % 7 AS INTEGER) AS dayofweek
FROM w
