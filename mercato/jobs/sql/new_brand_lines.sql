-- brand and line pairs first listed in the week from 2023-12-18, with their listings and the watched ones
WITH week AS (
  SELECT * FROM listings WHERE created_at >= TIMESTAMP '2023-12-18' AND created_at < TIMESTAMP '2023-12-25'
)
SELECT w.brand_id, w.line_id, COUNT(*) AS n_listings,
  COUNT(*) FILTER (EXISTS (SELECT 1 FROM watches x WHERE x.auction_id = w.auction_id
                           AND x.ts >= TIMESTAMP '2023-12-18' AND x.ts < TIMESTAMP '2023-12-25')) AS n_watched
FROM week w
WHERE NOT EXISTS (SELECT 1 FROM listings e WHERE e.created_at < TIMESTAMP '2023-12-18'
                  AND e.brand_id IS NOT DISTINCT FROM w.brand_id AND e.line_id IS NOT DISTINCT FROM w.line_id)
GROUP BY w.brand_id, w.line_id
