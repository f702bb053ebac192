-- each distinct timed watch event once
SELECT DISTINCT user_id, auction_id, ts FROM watches WHERE ts IS NOT NULL
