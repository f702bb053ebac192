-- listings with genre class and category (0 when unmatched) and brand dates
WITH gc AS (
  SELECT g.genre_id, g.class_id, c.major_class_id, g.category_id
  FROM genres g JOIN item_classes c ON c.class_id = g.class_id
)
SELECT l.auction_id, l.product_id, l.genre_id,
       COALESCE(gc.class_id, 0) AS class_id, COALESCE(gc.major_class_id, 0) AS major_class_id,
       COALESCE(gc.category_id, 0) AS category_id, l.brand_id,
       b.created_at AS brand_created_at, b.modified_at AS brand_modified_at,
       l.color_id, l.line_id, l.ref_price, l.relist_count, l.created_at, l.modified_at, l.title
FROM listings l
LEFT JOIN gc ON gc.genre_id = l.genre_id
LEFT JOIN brands b ON b.brand_id = l.brand_id
