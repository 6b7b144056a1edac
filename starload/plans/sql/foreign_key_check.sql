SELECT 'orders.customer_id' AS relation, customer_id AS id, count(*) AS referencing_rows
FROM shop_orders WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'items.order_id', order_id, count(*)
FROM order_items WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'items.product_id', product_id, count(*)
FROM order_items WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) GROUP BY 2
