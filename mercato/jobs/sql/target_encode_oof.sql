-- out-of-fold brand watch rate over four hash folds of the validation week's active listings
WITH p AS (SELECT TIMESTAMP '2023-12-18 00:00:00' AS o, TIMESTAMP '2023-12-25 00:00:00' AS n),
active AS (
  SELECT l.auction_id, l.brand_id FROM listings l, p
  WHERE l.created_at < p.n
    AND (l.created_at > p.n - INTERVAL 1 MONTH
         OR EXISTS (SELECT 1 FROM watches w WHERE w.auction_id = l.auction_id AND w.ts > p.n - INTERVAL 1 MONTH AND w.ts <= p.o))
    AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.auction_id = l.auction_id AND s.ts < p.o)
),
r AS (
  SELECT a.auction_id, a.brand_id,
         CAST(('0x' || substr(md5(CAST(a.auction_id AS VARCHAR) || '42'), 1, 8))::BIGINT % 4 AS INTEGER) AS fold,
         CASE WHEN EXISTS (SELECT 1 FROM watches w, p WHERE w.auction_id = a.auction_id AND w.ts >= p.o AND w.ts < p.n)
              THEN 1 ELSE 0 END AS y
  FROM active a
),
tot AS (SELECT brand_id, SUM(y) AS s, COUNT(*) AS c FROM r WHERE brand_id IS NOT NULL GROUP BY brand_id),
per AS (SELECT brand_id, fold, SUM(y) AS s, COUNT(*) AS c FROM r WHERE brand_id IS NOT NULL GROUP BY brand_id, fold)
SELECT r.auction_id, r.fold, r.brand_id,
       CASE WHEN r.brand_id IS NULL OR tot.c - per.c = 0 THEN NULL
            ELSE CAST(tot.s - per.s AS DOUBLE) / (tot.c - per.c) END AS brand_te
FROM r LEFT JOIN tot ON tot.brand_id = r.brand_id LEFT JOIN per ON per.brand_id = r.brand_id AND per.fold = r.fold
