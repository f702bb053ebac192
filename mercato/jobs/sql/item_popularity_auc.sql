-- AUC of the 30-day listing watch count for next-week watches over the active listings
WITH p AS (SELECT TIMESTAMP '2023-12-18 00:00:00' AS o, TIMESTAMP '2023-12-25 00:00:00' AS n),
active AS (
  SELECT l.auction_id FROM listings l, p
  WHERE l.created_at < p.n
    AND (l.created_at > p.n - INTERVAL 1 MONTH
         OR EXISTS (SELECT 1 FROM watches w WHERE w.auction_id = l.auction_id AND w.ts > p.n - INTERVAL 1 MONTH AND w.ts <= p.o))
    AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.auction_id = l.auction_id AND s.ts < p.o)
),
r AS (
  SELECT a.auction_id,
    (SELECT COUNT(*) FROM watches w JOIN listings l ON l.auction_id = w.auction_id, p
      WHERE w.auction_id = a.auction_id AND w.ts <= p.o AND w.ts > p.o - INTERVAL 30 DAY AND l.created_at < p.n) AS s,
    CASE WHEN EXISTS (SELECT 1 FROM watches w, p WHERE w.auction_id = a.auction_id AND w.ts >= p.o AND w.ts < p.n)
         THEN 1 ELSE 0 END AS y
  FROM active a
),
pairs AS (
  SELECT SUM(CASE WHEN x.s > z.s THEN 1.0 WHEN x.s = z.s THEN 0.5 ELSE 0.0 END) AS u
  FROM r x, r z WHERE x.y = 1 AND z.y = 0
)
SELECT CASE WHEN (SELECT COUNT(*) FROM r WHERE y = 1) = 0 OR (SELECT COUNT(*) FROM r WHERE y = 0) = 0 THEN NULL
            ELSE u / ((SELECT COUNT(*) FROM r WHERE y = 1) * (SELECT COUNT(*) FROM r WHERE y = 0)) END AS auc,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM r WHERE y = 1) AS n_pos,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM r WHERE y = 0) AS n_neg
FROM pairs
