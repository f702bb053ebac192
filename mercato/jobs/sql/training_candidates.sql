-- same-product candidates plus every labelled pair of the week, with labels
WITH p AS (SELECT TIMESTAMP '2023-12-18 00:00:00' AS o, TIMESTAMP '2023-12-25 00:00:00' AS n),
lab AS (
  SELECT user_id, auction_id, MAX(w) AS watch_actioned, MAX(b) AS bid_actioned FROM (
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
  SELECT DISTINCT up.user_id, l.auction_id FROM up
  JOIN (SELECT DISTINCT user_id FROM lab) u ON u.user_id = up.user_id
  JOIN listings l ON l.product_id = up.product_id, p WHERE l.created_at < p.n
)
SELECT COALESCE(c.user_id, lab.user_id) AS user_id, COALESCE(c.auction_id, lab.auction_id) AS auction_id,
       CAST(COALESCE(lab.watch_actioned, 0) AS INTEGER) AS watch_actioned,
       CAST(COALESCE(lab.bid_actioned, 0) AS INTEGER) AS bid_actioned,
       CASE WHEN c.user_id IS NULL THEN 0 ELSE 1 END AS from_candidates
FROM cand c FULL OUTER JOIN lab ON lab.user_id = c.user_id AND lab.auction_id = c.auction_id
