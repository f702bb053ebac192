-- watch and bid events up to the 2023-12-18 cutoff with listing attributes (watches: listings created before 2023-12-25)
WITH gc AS (SELECT g.genre_id, g.class_id FROM genres g JOIN item_classes c ON c.class_id = g.class_id),
m AS (SELECT l.*, COALESCE(gc.class_id, 0) AS cls FROM listings l LEFT JOIN gc ON gc.genre_id = l.genre_id)
SELECT 'watch' AS kind, w.user_id, w.auction_id, w.ts, m.product_id, m.brand_id, m.cls AS class_id, m.ref_price,
       m.relist_count, m.created_at AS listing_created_at
FROM watches w LEFT JOIN m ON m.auction_id = w.auction_id AND m.created_at < TIMESTAMP '2023-12-25 00:00:00'
WHERE w.ts <= TIMESTAMP '2023-12-18 00:00:00'
UNION ALL
SELECT 'bid', b.user_id, b.auction_id, b.ts, m.product_id, m.brand_id, m.cls, m.ref_price, m.relist_count, m.created_at
FROM bids b LEFT JOIN m ON m.auction_id = b.auction_id
WHERE b.ts <= TIMESTAMP '2023-12-18 00:00:00'
