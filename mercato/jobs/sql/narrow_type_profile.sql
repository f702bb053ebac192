-- range of every integer input column and the narrowest integer type strictly containing it
WITH r AS (
SELECT 'store_sales' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^d_[0-9]+$')::BIGINT FROM store_sales) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'calendar' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^(wm_yr_wk|wday|month|year|snap_ax|snap_bq|snap_cz)$')::BIGINT FROM calendar) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'item_prices' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^wm_yr_wk$')::BIGINT FROM item_prices) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'forecast_template' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^F[0-9]+$')::BIGINT FROM forecast_template) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'listings' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^(auction_id|product_id|genre_id|brand_id|color_id|line_id|relist_count)$')::BIGINT FROM listings) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'watches' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^(user_id|auction_id)$')::BIGINT FROM watches) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'bids' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^(user_id|auction_id)$')::BIGINT FROM bids) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'sold' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^auction_id$')::BIGINT FROM sold) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'genres' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^(genre_id|class_id|category_id)$')::BIGINT FROM genres) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'item_classes' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^(class_id|major_class_id)$')::BIGINT FROM item_classes) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'brands' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^brand_id$')::BIGINT FROM brands) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'target_members' AS table_name, column_name, MIN(v) AS min_value, MAX(v) AS max_value
FROM (SELECT COLUMNS('^user_id$')::BIGINT FROM target_members) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
)
SELECT table_name, column_name, min_value, max_value,
  CASE WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
       WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
       WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
       WHEN min_value > -9223372036854775808 AND max_value < 9223372036854775807 THEN 'bigint' END AS narrow_type
FROM r
