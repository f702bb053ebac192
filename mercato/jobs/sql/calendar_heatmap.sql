-- z-scored daily category means on a week x weekday grid per year; windows of 371 days from the Monday on or before 1 January
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))),
daily AS (SELECT l.cat_id, c.date, AVG(l.demand) AS value FROM long l JOIN calendar c ON c.d = l.d GROUP BY l.cat_id, c.date),
years AS (SELECT DISTINCT year(date) AS year FROM daily),
win AS (
  SELECT year, make_date(year, 1, 1) - CAST((dayofweek(make_date(year, 1, 1)) + 6) % 7 AS INTEGER) AS start FROM years
),
cells AS (
  SELECT d.cat_id, w.year, w.start, d.date, d.value FROM daily d JOIN win w
  ON d.date BETWEEN w.start AND w.start + 370
),
stats AS (SELECT cat_id, year, AVG(value) AS mu, STDDEV_POP(value) AS sd FROM cells GROUP BY cat_id, year)
SELECT c.cat_id, CAST(c.year AS INTEGER) AS year, c.date,
       CAST(floor((c.date - c.start) / 7) AS INTEGER) AS week,
       CAST((dayofweek(c.date) + 6) % 7 AS INTEGER) AS weekday,
       CASE WHEN st.sd = 0 THEN NULL ELSE (c.value - st.mu) / st.sd END AS z
FROM cells c JOIN stats st ON st.cat_id = c.cat_id AND st.year = c.year
WHERE year(c.date) = c.year
