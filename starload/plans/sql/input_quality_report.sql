SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) - count(order_id) AS null_count, coalesce(sum(CASE WHEN order_id = '' OR order_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT order_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) - count(customer_id) AS null_count, coalesce(sum(CASE WHEN customer_id = '' OR customer_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT customer_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows,
       count(*) - count(order_status) AS null_count, coalesce(sum(CASE WHEN order_status = '' OR order_status IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT order_status) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS rows,
       count(*) - count(order_purchase_timestamp) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT order_purchase_timestamp) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS rows,
       count(*) - count(order_approved_at) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT order_approved_at) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS rows,
       count(*) - count(order_delivered_carrier_date) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT order_delivered_carrier_date) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS rows,
       count(*) - count(order_delivered_customer_date) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT order_delivered_customer_date) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS rows,
       count(*) - count(order_estimated_delivery_date) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT order_estimated_delivery_date) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'load_batch' AS column_name, count(*) AS rows,
       count(*) - count(load_batch) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT load_batch) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'ingested_at' AS column_name, count(*) AS rows,
       count(*) - count(ingested_at) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT ingested_at) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows
FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) - count(order_id) AS null_count, coalesce(sum(CASE WHEN order_id = '' OR order_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT order_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS rows,
       count(*) - count(order_item_id) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT order_item_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS rows,
       count(*) - count(product_id) AS null_count, coalesce(sum(CASE WHEN product_id = '' OR product_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT product_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS rows,
       count(*) - count(seller_id) AS null_count, coalesce(sum(CASE WHEN seller_id = '' OR seller_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT seller_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS rows,
       count(*) - count(shipping_limit_date) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT shipping_limit_date) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS rows,
       count(*) - count(price) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT price) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS rows,
       count(*) - count(freight_value) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT freight_value) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'load_batch' AS column_name, count(*) AS rows,
       count(*) - count(load_batch) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT load_batch) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'ingested_at' AS column_name, count(*) AS rows,
       count(*) - count(ingested_at) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT ingested_at) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS repeated_rows
FROM order_items
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) - count(customer_id) AS null_count, coalesce(sum(CASE WHEN customer_id = '' OR customer_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT customer_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS repeated_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS rows,
       count(*) - count(customer_unique_id) AS null_count, coalesce(sum(CASE WHEN customer_unique_id = '' OR customer_unique_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT customer_unique_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS repeated_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS rows,
       count(*) - count(customer_zip_code_prefix) AS null_count, coalesce(sum(CASE WHEN customer_zip_code_prefix = '' OR customer_zip_code_prefix IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT customer_zip_code_prefix) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS repeated_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, count(*) AS rows,
       count(*) - count(customer_city) AS null_count, coalesce(sum(CASE WHEN customer_city = '' OR customer_city IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT customer_city) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS repeated_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, count(*) AS rows,
       count(*) - count(customer_state) AS null_count, coalesce(sum(CASE WHEN customer_state = '' OR customer_state IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT customer_state) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS repeated_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'load_batch' AS column_name, count(*) AS rows,
       count(*) - count(load_batch) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT load_batch) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS repeated_rows
FROM shop_customers
UNION ALL
SELECT 'shop_products' AS table_name, 'product_id' AS column_name, count(*) AS rows,
       count(*) - count(product_id) AS null_count, coalesce(sum(CASE WHEN product_id = '' OR product_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT product_id) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_category_name' AS column_name, count(*) AS rows,
       count(*) - count(product_category_name) AS null_count, coalesce(sum(CASE WHEN product_category_name = '' OR product_category_name IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN 1 ELSE 0 END), 0) AS token_count,
       count(DISTINCT product_category_name) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_name_lenght' AS column_name, count(*) AS rows,
       count(*) - count(product_name_lenght) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT product_name_lenght) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_description_lenght' AS column_name, count(*) AS rows,
       count(*) - count(product_description_lenght) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT product_description_lenght) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS rows,
       count(*) - count(product_photos_qty) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT product_photos_qty) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_weight_g' AS column_name, count(*) AS rows,
       count(*) - count(product_weight_g) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT product_weight_g) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_length_cm' AS column_name, count(*) AS rows,
       count(*) - count(product_length_cm) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT product_length_cm) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_height_cm' AS column_name, count(*) AS rows,
       count(*) - count(product_height_cm) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT product_height_cm) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'product_width_cm' AS column_name, count(*) AS rows,
       count(*) - count(product_width_cm) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT product_width_cm) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
UNION ALL
SELECT 'shop_products' AS table_name, 'load_batch' AS column_name, count(*) AS rows,
       count(*) - count(load_batch) AS null_count, coalesce(0, 0) AS token_count,
       count(DISTINCT load_batch) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) AS repeated_rows
FROM shop_products
