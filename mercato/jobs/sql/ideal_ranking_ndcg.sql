-- mean NDCG@20 of same-product candidates ranked by true relevance (bid 2, watch 1, else 0)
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
),
lists AS (
  SELECT user_id, auction_id, rk FROM (
    SELECT c.user_id, c.auction_id,
           ROW_NUMBER() OVER (PARTITION BY c.user_id ORDER BY
             CASE WHEN lab.ba = 1 THEN 2 WHEN lab.wa = 1 THEN 1 ELSE 0 END DESC, c.auction_id) - 1 AS rk
    FROM cand c LEFT JOIN lab ON lab.user_id = c.user_id AND lab.auction_id = c.auction_id
  ) WHERE rk < 20
),
truth AS (
  SELECT user_id, auction_id, 1 AS rel FROM lab WHERE wa = 1
  UNION ALL SELECT user_id, auction_id, 2 FROM lab WHERE ba = 1
),
seq AS (
  SELECT l.user_id, l.auction_id, l.rk, COALESCE(t.rel, 0) AS rel
  FROM lists l LEFT JOIN truth t ON t.user_id = l.user_id AND t.auction_id = l.auction_id
  UNION ALL
  SELECT t.user_id, t.auction_id, 100, t.rel FROM truth t
  WHERE NOT EXISTS (SELECT 1 FROM lists l WHERE l.user_id = t.user_id AND l.auction_id = t.auction_id)
),
pos AS (SELECT user_id, rel, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rk, rel, auction_id) AS i FROM seq),
dcg AS (SELECT user_id, SUM((pow(2, rel) - 1) / log2(i + 1)) AS d FROM pos WHERE i <= 20 GROUP BY user_id),
ipos AS (SELECT user_id, rel, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rel DESC) AS i FROM truth),
idcg AS (SELECT user_id, SUM((pow(2, rel) - 1) / log2(i + 1)) AS d FROM ipos WHERE i <= 20 GROUP BY user_id),
users AS (SELECT user_id FROM lists UNION SELECT user_id FROM truth),
per AS (
  SELECT u.user_id, CASE WHEN COALESCE(idcg.d, 0) = 0 THEN 0.0 ELSE COALESCE(dcg.d, 0) / idcg.d END AS ndcg
  FROM users u LEFT JOIN dcg USING (user_id) LEFT JOIN idcg USING (user_id)
)
SELECT AVG(ndcg) AS mean_ndcg, CAST(COUNT(*) AS BIGINT) AS n_users FROM per
