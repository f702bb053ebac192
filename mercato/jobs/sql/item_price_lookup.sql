-- distinct weekly prices of the item with the smallest item_id among the sales rows
SELECT DISTINCT store_id, wm_yr_wk, sell_price
FROM item_prices
WHERE item_id = (SELECT MIN(item_id) FROM store_sales)
