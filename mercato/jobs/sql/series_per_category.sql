-- distinct series per category
SELECT cat_id, CAST(COUNT(DISTINCT id) AS BIGINT) AS n_series
FROM store_sales
GROUP BY cat_id
