-- ranking rows of the validation week: binary label, weight max(watch, 2 x bid, 1), per-member group size
WITH p AS (SELECT TIMESTAMP '2023-12-18 00:00:00' AS o, TIMESTAMP '2023-12-25 00:00:00' AS n),
lab AS (
  SELECT user_id, auction_id, MAX(w) AS wa, MAX(b) AS ba FROM (
    SELECT user_id, auction_id, 1 AS w, 0 AS b FROM watches, p WHERE ts >= p.o AND ts < p.n
    UNION ALL SELECT user_id, auction_id, 0, 1 FROM bids, p WHERE ts >= p.o AND ts < p.n) GROUP BY user_id, auction_id
),
up AS (
  SELECT w.user_id, l.product_id FROM watches w JOIN listings l ON l.auction_id = w.auction_id, p
  WHERE w.ts <= p.o AND l.created_at < p.n
  UNION
  SELECT b.user_id, l.product_id FROM bids b JOIN listings l ON l.auction_id = b.auction_id, p WHERE b.ts <= p.o
),
cand AS (
  SELECT DISTINCT up.user_id, l.auction_id FROM up JOIN (SELECT DISTINCT user_id FROM lab) u ON u.user_id = up.user_id
  JOIN listings l ON l.product_id = up.product_id, p WHERE l.created_at < p.n
)
SELECT c.user_id, c.auction_id,
       CASE WHEN COALESCE(lab.wa, 0) = 1 OR COALESCE(lab.ba, 0) = 1 THEN 1 ELSE 0 END AS label,
       CAST(GREATEST(COALESCE(lab.wa, 0), 2 * COALESCE(lab.ba, 0), 1) AS INTEGER) AS weight,
       CAST(COUNT(*) OVER (PARTITION BY c.user_id) AS BIGINT) AS group_size
FROM cand c LEFT JOIN lab ON lab.user_id = c.user_id AND lab.auction_id = c.auction_id
