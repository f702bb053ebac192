-- pairs watched or bid on in [2023-12-18, 2023-12-25)
WITH w AS (
  SELECT user_id, auction_id, 1 AS w, 0 AS b FROM watches
  WHERE ts >= TIMESTAMP '2023-12-18 00:00:00' AND ts < TIMESTAMP '2023-12-25 00:00:00'
  UNION ALL
  SELECT user_id, auction_id, 0, 1 FROM bids
  WHERE ts >= TIMESTAMP '2023-12-18 00:00:00' AND ts < TIMESTAMP '2023-12-25 00:00:00'
)
SELECT user_id, auction_id, CAST(MAX(w) AS INTEGER) AS watch_actioned, CAST(MAX(b) AS INTEGER) AS bid_actioned
FROM w GROUP BY user_id, auction_id
