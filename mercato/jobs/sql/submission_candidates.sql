-- same-product candidates of every target member for the week from 2023-12-25, with the member's watch count
WITH p AS (SELECT TIMESTAMP '2023-12-25 00:00:00' AS o, TIMESTAMP '2024-01-01 00:00:00' AS n),
up AS (
  SELECT w.user_id, l.product_id FROM watches w JOIN listings l ON l.auction_id = w.auction_id, p
  WHERE w.ts <= p.o AND l.created_at < p.n
  UNION
  SELECT b.user_id, l.product_id FROM bids b JOIN listings l ON l.auction_id = b.auction_id, p WHERE b.ts <= p.o
),
wc AS (
  SELECT w.user_id, COUNT(*) AS c FROM watches w JOIN listings l ON l.auction_id = w.auction_id, p
  WHERE w.ts <= p.o AND l.created_at < p.n GROUP BY w.user_id
)
SELECT DISTINCT up.user_id, l.auction_id, l.product_id, CAST(COALESCE(wc.c, 0) AS BIGINT) AS user_watch_cnt
FROM up JOIN target_members t ON t.user_id = up.user_id
JOIN listings l ON l.product_id = up.product_id
LEFT JOIN wc ON wc.user_id = up.user_id, p
WHERE l.created_at < p.n
