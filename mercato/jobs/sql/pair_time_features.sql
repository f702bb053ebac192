-- per pair: watches up to the cutoff and floored day ages
WITH w AS (
  SELECT user_id, auction_id,
         CAST(floor(date_diff('microsecond', ts, TIMESTAMP '2023-12-18 00:00:00') / 86400000000.0) AS BIGINT) AS age
  FROM watches WHERE ts <= TIMESTAMP '2023-12-18 00:00:00'
)
SELECT user_id, auction_id, CAST(COUNT(*) AS BIGINT) AS watch_cnt, MAX(age) AS max_age_days, MIN(age) AS min_age_days,
       MAX(age) - MIN(age) AS age_span_days
FROM w GROUP BY user_id, auction_id
