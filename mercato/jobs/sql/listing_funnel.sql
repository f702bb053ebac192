WITH classed AS (
    SELECT genre_id, major_class_id FROM genres JOIN item_classes USING (class_id)
), events AS (
    SELECT l.auction_id, l.created_at, date_trunc('week', l.created_at)::DATE AS week_start,
           coalesce(c.major_class_id, 0) AS major_class_id,
           EXISTS (SELECT 1 FROM watches w WHERE w.auction_id = l.auction_id AND w.ts >= l.created_at) AS watched,
           EXISTS (SELECT 1 FROM bids b WHERE b.auction_id = l.auction_id AND b.ts >= l.created_at) AS bid,
           (SELECT min(s.ts) FROM sold s WHERE s.auction_id = l.auction_id AND s.ts >= l.created_at) AS sold_at
    FROM listings l LEFT JOIN classed c ON c.genre_id = l.genre_id
)
SELECT week_start, major_class_id, count(*) AS n_listings, count(*) FILTER (watched) AS n_watched,
       count(*) FILTER (bid) AS n_bid, count(sold_at) AS n_sold,
       median((epoch_us(sold_at) - epoch_us(created_at)) / 86400000000.0) AS median_days_to_sale
FROM events
GROUP BY ALL
