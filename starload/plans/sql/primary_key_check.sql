SELECT 'shop_orders' AS table_name, coalesce(CAST(a.order_id AS VARCHAR), 'nan') AS key_text, a.rows, b.distinct_rows, a.batches
FROM (SELECT order_id, count(*) AS rows, count(DISTINCT load_batch) AS batches FROM shop_orders GROUP BY ALL) a
JOIN (SELECT order_id, count(*) AS distinct_rows FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders) GROUP BY ALL) b ON a.order_id IS NOT DISTINCT FROM b.order_id
WHERE a.rows > 1 OR a.order_id IS NULL
UNION ALL
SELECT 'order_items' AS table_name, coalesce(CAST(a.order_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(a.order_item_id AS VARCHAR), 'nan') AS key_text, a.rows, b.distinct_rows, a.batches
FROM (SELECT order_id, order_item_id, count(*) AS rows, count(DISTINCT load_batch) AS batches FROM order_items GROUP BY ALL) a
JOIN (SELECT order_id, order_item_id, count(*) AS distinct_rows FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items) GROUP BY ALL) b ON a.order_id IS NOT DISTINCT FROM b.order_id AND a.order_item_id IS NOT DISTINCT FROM b.order_item_id
WHERE a.rows > 1 OR a.order_id IS NULL OR a.order_item_id IS NULL
UNION ALL
SELECT 'shop_customers' AS table_name, coalesce(CAST(a.customer_id AS VARCHAR), 'nan') AS key_text, a.rows, b.distinct_rows, a.batches
FROM (SELECT customer_id, count(*) AS rows, count(DISTINCT load_batch) AS batches FROM shop_customers GROUP BY ALL) a
JOIN (SELECT customer_id, count(*) AS distinct_rows FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM shop_customers) GROUP BY ALL) b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
WHERE a.rows > 1 OR a.customer_id IS NULL
UNION ALL
SELECT 'shop_products' AS table_name, coalesce(CAST(a.product_id AS VARCHAR), 'nan') AS key_text, a.rows, b.distinct_rows, a.batches
FROM (SELECT product_id, count(*) AS rows, count(DISTINCT load_batch) AS batches FROM shop_products GROUP BY ALL) a
JOIN (SELECT product_id, count(*) AS distinct_rows FROM (SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM shop_products) GROUP BY ALL) b ON a.product_id IS NOT DISTINCT FROM b.product_id
WHERE a.rows > 1 OR a.product_id IS NULL
