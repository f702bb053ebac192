-- per target member: watch history to 2023-12-25 with listing price and relist statistics
WITH h AS (
  SELECT w.user_id, w.ts, l.relist_count, l.ref_price
  FROM watches w LEFT JOIN listings l ON l.auction_id = w.auction_id
  WHERE w.ts <= TIMESTAMP '2023-12-25 00:00:00'
),
p AS (
  SELECT user_id, COUNT(*) AS watch_cnt, AVG(relist_count) AS relist_mean, SUM(relist_count) AS relist_sum,
         AVG(ref_price) AS price_mean, SUM(ref_price) AS price_sum,
         MIN(CAST(floor(date_diff('microsecond', ts, TIMESTAMP '2023-12-25 00:00:00') / 86400000000.0) AS BIGINT)) AS last_days
  FROM h GROUP BY user_id
)
SELECT t.user_id, CAST(COALESCE(p.watch_cnt, 0) AS BIGINT) AS watch_cnt,
       COALESCE(p.relist_mean, 0.0) AS relist_mean, CAST(COALESCE(p.relist_sum, 0) AS BIGINT) AS relist_sum,
       COALESCE(p.price_mean, 0.0) AS price_mean, COALESCE(p.price_sum, 0.0) AS price_sum,
       CAST(COALESCE(p.last_days, 999) AS BIGINT) AS last_watch_days
FROM target_members t LEFT JOIN p USING (user_id)
