-- every listing with its earliest sale time
SELECT l.auction_id, l.created_at, s.sold_at
FROM listings l LEFT JOIN (SELECT auction_id, MIN(ts) AS sold_at FROM sold GROUP BY auction_id) s ON s.auction_id = l.auction_id
