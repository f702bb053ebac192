-- row count, repeated-row count and per-column null count of every input table
SELECT table_name, column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_repeated AS BIGINT) AS n_repeated,
       CAST(n_null AS BIGINT) AS n_null FROM (
SELECT 'store_sales' AS table_name, column_name,
  (SELECT COUNT(*) FROM store_sales) AS n_rows,
  (SELECT COUNT(*) FROM store_sales) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store_sales)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM store_sales) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'calendar' AS table_name, column_name,
  (SELECT COUNT(*) FROM calendar) AS n_rows,
  (SELECT COUNT(*) FROM calendar) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM calendar)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'item_prices' AS table_name, column_name,
  (SELECT COUNT(*) FROM item_prices) AS n_rows,
  (SELECT COUNT(*) FROM item_prices) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_prices)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM item_prices) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'forecast_template' AS table_name, column_name,
  (SELECT COUNT(*) FROM forecast_template) AS n_rows,
  (SELECT COUNT(*) FROM forecast_template) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM forecast_template)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM forecast_template) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'listings' AS table_name, column_name,
  (SELECT COUNT(*) FROM listings) AS n_rows,
  (SELECT COUNT(*) FROM listings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM listings)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM listings) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'watches' AS table_name, column_name,
  (SELECT COUNT(*) FROM watches) AS n_rows,
  (SELECT COUNT(*) FROM watches) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM watches)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM watches) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'bids' AS table_name, column_name,
  (SELECT COUNT(*) FROM bids) AS n_rows,
  (SELECT COUNT(*) FROM bids) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM bids)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM bids) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'sold' AS table_name, column_name,
  (SELECT COUNT(*) FROM sold) AS n_rows,
  (SELECT COUNT(*) FROM sold) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sold)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM sold) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'genres' AS table_name, column_name,
  (SELECT COUNT(*) FROM genres) AS n_rows,
  (SELECT COUNT(*) FROM genres) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM genres)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM genres) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'item_classes' AS table_name, column_name,
  (SELECT COUNT(*) FROM item_classes) AS n_rows,
  (SELECT COUNT(*) FROM item_classes) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM item_classes)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM item_classes) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'brands' AS table_name, column_name,
  (SELECT COUNT(*) FROM brands) AS n_rows,
  (SELECT COUNT(*) FROM brands) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM brands)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM brands) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT 'target_members' AS table_name, column_name,
  (SELECT COUNT(*) FROM target_members) AS n_rows,
  (SELECT COUNT(*) FROM target_members) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM target_members)) AS n_repeated,
  COUNT(*) FILTER (WHERE v IS NULL) AS n_null
FROM (SELECT COLUMNS(*)::VARCHAR FROM target_members) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
)
