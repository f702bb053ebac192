-- every timed watch, bid and sale row with its event date
SELECT 'watch' AS kind, user_id, auction_id, ts, CAST(ts AS DATE) AS event_date FROM watches WHERE ts IS NOT NULL
UNION ALL
SELECT 'bid', user_id, auction_id, ts, CAST(ts AS DATE) FROM bids WHERE ts IS NOT NULL
UNION ALL
SELECT 'sale', CAST(NULL AS BIGINT), auction_id, ts, CAST(ts AS DATE) FROM sold WHERE ts IS NOT NULL
