-- rolling-origin 30-day-mean forecast over four 28-day windows
WITH s AS (SELECT DISTINCT * FROM store_sales),
long AS (SELECT * FROM s UNPIVOT INCLUDE NULLS (demand FOR d IN (COLUMNS('^d_[0-9]+$')))),
cells AS (SELECT id, CAST(substr(d, 3) AS INTEGER) AS day, demand FROM long),
ends AS (SELECT UNNEST([916, 944, 972, 1000]) AS window_end),
fc AS (
  SELECT e.window_end, i.id,
         COALESCE((SELECT AVG(c.demand) FROM cells c
                   WHERE c.id = i.id AND c.day BETWEEN e.window_end - 57 AND e.window_end - 28), 0) AS f
  FROM ends e, (SELECT DISTINCT id FROM cells) i
)
SELECT fc.window_end AS window_end,
       SQRT(AVG((c.demand - fc.f) * (c.demand - fc.f))) AS rmse,
       CAST(COUNT(*) AS BIGINT) AS n_points
FROM fc JOIN cells c ON c.id = fc.id AND c.day BETWEEN fc.window_end - 27 AND fc.window_end
WHERE c.demand IS NOT NULL
GROUP BY fc.window_end
