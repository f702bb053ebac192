-- listings (created before 2023-12-25) of products a labelled member watched or bid on by 2023-12-18
WITH p AS (SELECT TIMESTAMP '2023-12-18 00:00:00' AS o, TIMESTAMP '2023-12-25 00:00:00' AS n),
users AS (
  SELECT user_id FROM watches, p WHERE ts >= p.o AND ts < p.n
  UNION SELECT user_id FROM bids, p WHERE ts >= p.o AND ts < p.n
),
up AS (
  SELECT w.user_id, l.product_id FROM watches w JOIN listings l ON l.auction_id = w.auction_id, p
  WHERE w.ts <= p.o AND l.created_at < p.n
  UNION
  SELECT b.user_id, l.product_id FROM bids b JOIN listings l ON l.auction_id = b.auction_id, p
  WHERE b.ts <= p.o
)
SELECT DISTINCT up.user_id, l.auction_id, l.product_id
FROM up JOIN users u ON u.user_id = up.user_id
JOIN listings l ON l.product_id = up.product_id, p
WHERE l.created_at < p.n
