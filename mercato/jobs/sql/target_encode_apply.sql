-- brand watch rate of the training week's active listings applied to the validation week's
WITH act AS (
  SELECT pr.o, l.auction_id, l.brand_id,
         CASE WHEN EXISTS (SELECT 1 FROM watches w WHERE w.auction_id = l.auction_id AND w.ts >= pr.o AND w.ts < pr.n)
              THEN 1 ELSE 0 END AS y
  FROM listings l,
       (VALUES (TIMESTAMP '2023-12-11 00:00:00', TIMESTAMP '2023-12-18 00:00:00'),
               (TIMESTAMP '2023-12-18 00:00:00', TIMESTAMP '2023-12-25 00:00:00')) pr(o, n)
  WHERE l.created_at < pr.n
    AND (l.created_at > pr.n - INTERVAL 1 MONTH
         OR EXISTS (SELECT 1 FROM watches w WHERE w.auction_id = l.auction_id AND w.ts > pr.n - INTERVAL 1 MONTH AND w.ts <= pr.o))
    AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.auction_id = l.auction_id AND s.ts < pr.o)
),
rate AS (SELECT brand_id, AVG(y) AS te FROM act WHERE o = TIMESTAMP '2023-12-11 00:00:00' AND brand_id IS NOT NULL GROUP BY brand_id)
SELECT a.auction_id, a.brand_id, CAST(r.te AS DOUBLE) AS brand_te
FROM act a LEFT JOIN rate r ON r.brand_id = a.brand_id
WHERE a.o = TIMESTAMP '2023-12-18 00:00:00'
