-- ROC points of the 30-day listing watch count for next-week watches, one per distinct count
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
tot AS (SELECT SUM(y) AS pp, SUM(1 - y) AS qq FROM r)
SELECT CAST(t.s AS DOUBLE) AS threshold,
  CASE WHEN tot.qq = 0 THEN NULL ELSE CAST((SELECT COUNT(*) FROM r WHERE y = 0 AND s >= t.s) AS DOUBLE) / tot.qq END AS fpr,
  CASE WHEN tot.pp = 0 THEN NULL ELSE CAST((SELECT COUNT(*) FROM r WHERE y = 1 AND s >= t.s) AS DOUBLE) / tot.pp END AS tpr
FROM (SELECT DISTINCT s FROM r) t, tot
