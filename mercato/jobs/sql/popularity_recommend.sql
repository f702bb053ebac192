-- same-product candidates ranked by last week's listing watches, backfilled from a 40-listing pool, top 20
WITH p AS (SELECT TIMESTAMP '2023-12-18 00:00:00' AS o, TIMESTAMP '2023-12-25 00:00:00' AS n),
users AS (
  SELECT user_id FROM watches, p WHERE ts >= p.o AND ts < p.n
  UNION SELECT user_id FROM bids, p WHERE ts >= p.o AND ts < p.n
),
up AS (
  SELECT w.user_id, l.product_id FROM watches w JOIN listings l ON l.auction_id = w.auction_id, p
  WHERE w.ts <= p.o AND l.created_at < p.n
  UNION
  SELECT b.user_id, l.product_id FROM bids b JOIN listings l ON l.auction_id = b.auction_id, p WHERE b.ts <= p.o
),
cand AS (
  SELECT DISTINCT up.user_id, l.auction_id FROM up JOIN users u ON u.user_id = up.user_id
  JOIN listings l ON l.product_id = up.product_id, p WHERE l.created_at < p.n
),
sc AS (SELECT auction_id, COUNT(*) AS s FROM watches, p WHERE ts > p.o - INTERVAL 7 DAY AND ts <= p.o GROUP BY auction_id),
scored AS (SELECT c.user_id, c.auction_id, COALESCE(sc.s, 0) AS score FROM cand c LEFT JOIN sc USING (auction_id)),
pool AS (
  SELECT auction_id, score FROM (SELECT DISTINCT auction_id, score FROM scored) ORDER BY score DESC, auction_id LIMIT 40
),
short AS (SELECT user_id FROM scored GROUP BY user_id HAVING COUNT(*) < 20),
filled AS (
  SELECT user_id, auction_id, MAX(score) AS score FROM (
    SELECT * FROM scored
    UNION ALL SELECT s.user_id, pool.auction_id, pool.score - 999 FROM short s, pool
  ) GROUP BY user_id, auction_id
)
SELECT user_id, auction_id, CAST(score AS BIGINT) AS score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY score DESC, auction_id) - 1 AS rk FROM filled
) WHERE rk < 20
