-- stage-three features per labelled member and same-product candidate, cutoff 2023-12-18
WITH p AS (SELECT TIMESTAMP '2023-12-18 00:00:00' AS o, TIMESTAMP '2023-12-25 00:00:00' AS n),
gc AS (SELECT g.genre_id, g.class_id FROM genres g JOIN item_classes c ON c.class_id = g.class_id),
m AS (SELECT l.*, COALESCE(gc.class_id, 0) AS cls FROM listings l LEFT JOIN gc ON gc.genre_id = l.genre_id),
lab AS (
  SELECT user_id, auction_id, MAX(w) AS watch_actioned, MAX(b) AS bid_actioned FROM (
    SELECT user_id, auction_id, 1 AS w, 0 AS b FROM watches, p WHERE ts >= p.o AND ts < p.n
    UNION ALL SELECT user_id, auction_id, 0, 1 FROM bids, p WHERE ts >= p.o AND ts < p.n) GROUP BY user_id, auction_id
),
h AS (
  SELECT 'watch' AS kind, w.user_id, w.ts, m.auction_id, m.product_id, m.brand_id, m.cls, m.relist_count, m.ref_price
  FROM watches w JOIN m ON m.auction_id = w.auction_id, p WHERE w.ts <= p.o AND m.created_at < p.n
  UNION ALL
  SELECT 'bid', b.user_id, b.ts, m.auction_id, m.product_id, m.brand_id, m.cls, m.relist_count, m.ref_price
  FROM bids b JOIN m ON m.auction_id = b.auction_id, p WHERE b.ts <= p.o
),
up AS (SELECT DISTINCT user_id, product_id FROM h),
cand AS (
  SELECT DISTINCT up.user_id, l.auction_id FROM up
  JOIN (SELECT DISTINCT user_id FROM lab) u ON u.user_id = up.user_id
  JOIN listings l ON l.product_id = up.product_id, p WHERE l.created_at < p.n
),
prof AS (
  SELECT user_id, COUNT(*) AS cnt, AVG(relist_count) AS rm, SUM(relist_count) AS rs, AVG(ref_price) AS pm, SUM(ref_price) AS ps,
         MIN(CAST(floor(date_diff('microsecond', ts, (SELECT o FROM p)) / 86400000000.0) AS BIGINT)) AS last_days
  FROM h WHERE kind = 'watch' GROUP BY user_id
),
bmean AS (SELECT brand_id, AVG(ref_price) AS mp FROM m, p WHERE m.created_at < p.n AND brand_id IS NOT NULL GROUP BY brand_id),
cmean AS (SELECT cls, AVG(ref_price) AS mp FROM m, p WHERE m.created_at < p.n GROUP BY cls),
base AS (
  SELECT c.user_id, c.auction_id, CAST(COALESCE(lab.watch_actioned, 0) AS INTEGER) AS watch_actioned,
         CAST(COALESCE(lab.bid_actioned, 0) AS INTEGER) AS bid_actioned,
         m.product_id, m.brand_id, m.cls, m.ref_price, m.relist_count, m.created_at
  FROM cand c JOIN m ON m.auction_id = c.auction_id
  LEFT JOIN lab ON lab.user_id = c.user_id AND lab.auction_id = c.auction_id
)
SELECT b.user_id, b.auction_id, b.watch_actioned, b.bid_actioned, b.product_id, b.brand_id, b.cls AS class_id,
  b.ref_price, b.relist_count,
  (SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.auction_id = b.auction_id) AS watch_auction_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.auction_id = b.auction_id AND h.user_id = b.user_id) AS watch_user_auction_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.brand_id = b.brand_id) AS watch_brand_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.brand_id = b.brand_id AND h.user_id = b.user_id) AS watch_user_brand_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.cls = b.cls) AS watch_class_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.cls = b.cls AND h.user_id = b.user_id) AS watch_user_class_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.product_id = b.product_id) AS watch_product_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.product_id = b.product_id AND h.user_id = b.user_id) AS watch_user_product_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'bid' AND h.auction_id = b.auction_id) AS bid_auction_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'bid' AND h.auction_id = b.auction_id AND h.user_id = b.user_id) AS bid_user_auction_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'bid' AND h.brand_id = b.brand_id) AS bid_brand_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'bid' AND h.brand_id = b.brand_id AND h.user_id = b.user_id) AS bid_user_brand_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'bid' AND h.cls = b.cls) AS bid_class_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'bid' AND h.cls = b.cls AND h.user_id = b.user_id) AS bid_user_class_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'bid' AND h.product_id = b.product_id) AS bid_product_cnt,
  (SELECT COUNT(*) FROM h WHERE kind = 'bid' AND h.product_id = b.product_id AND h.user_id = b.user_id) AS bid_user_product_cnt,
  CAST(COALESCE(prof.cnt, 0) AS BIGINT) AS user_watch_cnt,
  COALESCE(prof.rm, 0.0) AS user_relist_mean, CAST(COALESCE(prof.rs, 0) AS BIGINT) AS user_relist_sum,
  COALESCE(prof.pm, 0.0) AS user_price_mean, COALESCE(prof.ps, 0.0) AS user_price_sum,
  CASE WHEN b.ref_price IS NULL OR b.ref_price = 0 THEN NULL ELSE COALESCE(prof.pm, 0.0) / b.ref_price END AS user_price_ratio,
  CASE WHEN b.relist_count IS NULL OR b.relist_count = 0 THEN NULL ELSE COALESCE(prof.rm, 0.0) / b.relist_count END AS user_relist_ratio,
  CAST(floor(date_diff('microsecond', b.created_at, (SELECT o FROM p)) / 86400000000.0) AS BIGINT) AS listing_age_days,
  CAST(COALESCE(prof.last_days, 999) AS BIGINT) AS user_last_watch_days,
  CAST(COALESCE((SELECT MIN(CAST(floor(date_diff('microsecond', h.ts, (SELECT o FROM p)) / 86400000000.0) AS BIGINT))
                 FROM h WHERE kind = 'watch' AND h.auction_id = b.auction_id), 0) AS BIGINT) AS item_last_watch_days,
  CASE WHEN COALESCE(prof.cnt, 0) = 0 THEN 0.0 ELSE
    CAST((SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.brand_id = b.brand_id AND h.user_id = b.user_id) AS DOUBLE) / prof.cnt END AS brand_share,
  CASE WHEN COALESCE(prof.cnt, 0) = 0 THEN 0.0 ELSE
    CAST((SELECT COUNT(*) FROM h WHERE kind = 'watch' AND h.cls = b.cls AND h.user_id = b.user_id) AS DOUBLE) / prof.cnt END AS class_share,
  CASE WHEN bmean.mp IS NULL OR bmean.mp = 0 THEN NULL ELSE b.ref_price / bmean.mp END AS price_rate_to_brand,
  CASE WHEN cmean.mp IS NULL OR cmean.mp = 0 THEN NULL ELSE b.ref_price / cmean.mp END AS price_rate_to_class
FROM base b
LEFT JOIN prof ON prof.user_id = b.user_id
LEFT JOIN bmean ON bmean.brand_id = b.brand_id
LEFT JOIN cmean ON cmean.cls = b.cls
