-- 0-based byte-order codes of the five id columns and the four event columns (nulls read as 'unknown')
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
allv AS (SELECT * FROM ids UNION SELECT * FROM ev)
SELECT column_name, value,
       CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY CAST(value AS BLOB)) - 1 AS INTEGER) AS code
FROM allv
