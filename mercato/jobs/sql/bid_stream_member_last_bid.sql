-- latest bid time and bid count per member
SELECT user_id, MAX(ts) AS last_bid_ts, CAST(COUNT(*) AS BIGINT) AS n_bids FROM bids WHERE ts IS NOT NULL GROUP BY user_id
