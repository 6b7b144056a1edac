SELECT 'shop_orders' AS table_name, CAST(r.load_batch AS INTEGER) AS load_batch, r.rows, r.keys,
       coalesce(n.new_keys, 0) AS new_keys, r.rows - d.distinct_rows AS repeated_rows
FROM (SELECT load_batch, count(*) AS rows, count(DISTINCT (order_id,)) AS keys FROM shop_orders GROUP BY 1) r
JOIN (SELECT load_batch, count(*) AS distinct_rows FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, load_batch, ingested_at FROM shop_orders) GROUP BY 1) d USING (load_batch)
LEFT JOIN (SELECT first_batch AS load_batch, count(*) AS new_keys FROM (SELECT order_id, min(load_batch) AS first_batch FROM shop_orders GROUP BY ALL) GROUP BY 1) n USING (load_batch)
UNION ALL
SELECT 'order_items' AS table_name, CAST(r.load_batch AS INTEGER) AS load_batch, r.rows, r.keys,
       coalesce(n.new_keys, 0) AS new_keys, r.rows - d.distinct_rows AS repeated_rows
FROM (SELECT load_batch, count(*) AS rows, count(DISTINCT (order_id, order_item_id,)) AS keys FROM order_items GROUP BY 1) r
JOIN (SELECT load_batch, count(*) AS distinct_rows FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, load_batch, ingested_at FROM order_items) GROUP BY 1) d USING (load_batch)
LEFT JOIN (SELECT first_batch AS load_batch, count(*) AS new_keys FROM (SELECT order_id, order_item_id, min(load_batch) AS first_batch FROM order_items GROUP BY ALL) GROUP BY 1) n USING (load_batch)
UNION ALL
SELECT 'shop_customers' AS table_name, CAST(r.load_batch AS INTEGER) AS load_batch, r.rows, r.keys,
       coalesce(n.new_keys, 0) AS new_keys, r.rows - d.distinct_rows AS repeated_rows
FROM (SELECT load_batch, count(*) AS rows, count(DISTINCT (customer_id,)) AS keys FROM shop_customers GROUP BY 1) r
JOIN (SELECT load_batch, count(*) AS distinct_rows FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, load_batch FROM shop_customers) GROUP BY 1) d USING (load_batch)
LEFT JOIN (SELECT first_batch AS load_batch, count(*) AS new_keys FROM (SELECT customer_id, min(load_batch) AS first_batch FROM shop_customers GROUP BY ALL) GROUP BY 1) n USING (load_batch)
UNION ALL
SELECT 'shop_products' AS table_name, CAST(r.load_batch AS INTEGER) AS load_batch, r.rows, r.keys,
       coalesce(n.new_keys, 0) AS new_keys, r.rows - d.distinct_rows AS repeated_rows
FROM (SELECT load_batch, count(*) AS rows, count(DISTINCT (product_id,)) AS keys FROM shop_products GROUP BY 1) r
JOIN (SELECT load_batch, count(*) AS distinct_rows FROM (SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, load_batch FROM shop_products) GROUP BY 1) d USING (load_batch)
LEFT JOIN (SELECT first_batch AS load_batch, count(*) AS new_keys FROM (SELECT product_id, min(load_batch) AS first_batch FROM shop_products GROUP BY ALL) GROUP BY 1) n USING (load_batch)
