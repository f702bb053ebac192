-- listings open at the 2023-12-18 cutoff, created or watched in the month before 2023-12-25
SELECT l.auction_id
FROM listings l
WHERE l.created_at < TIMESTAMP '2023-12-25 00:00:00'
  AND (l.created_at > TIMESTAMP '2023-11-25 00:00:00'
       OR EXISTS (SELECT 1 FROM watches w WHERE w.auction_id = l.auction_id
                  AND w.ts > TIMESTAMP '2023-11-25 00:00:00' AND w.ts <= TIMESTAMP '2023-12-18 00:00:00'))
  AND NOT EXISTS (SELECT 1 FROM sold s WHERE s.auction_id = l.auction_id AND s.ts < TIMESTAMP '2023-12-18 00:00:00')
