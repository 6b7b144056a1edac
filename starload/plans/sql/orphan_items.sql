SELECT order_id, count(*) AS item_rows, count(DISTINCT order_item_id) AS distinct_items,
       CAST(sum(price) AS DECIMAL(18,2)) AS price_sum, min(load_batch) AS first_batch, max(load_batch) AS last_batch
FROM order_items
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY 1
