-- watches per listing and event day over the whole log
SELECT auction_id, CAST(ts AS DATE) AS event_date, CAST(COUNT(*) AS BIGINT) AS n_watches
FROM watches WHERE ts IS NOT NULL GROUP BY auction_id, CAST(ts AS DATE)
