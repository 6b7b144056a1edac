-- uses: cleaned_inputs
od AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
              order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM o_prep),
itd AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items),
cd AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM cu_prep),
pd AS (SELECT DISTINCT product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty,
              product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM p_prep)
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_in,
       (SELECT count(*) FROM od WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) AS rows_out,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM od) AS repeated_rows,
       (SELECT count(*) FROM od WHERE order_id IS NULL OR customer_id IS NULL) AS null_key_rows,
       0 AS filled_values
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items),
       (SELECT count(*) FROM itd WHERE order_id IS NOT NULL),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM itd),
       (SELECT count(*) FROM itd WHERE order_id IS NULL),
       (SELECT coalesce(sum((order_item_id IS NULL)::INT + (price IS NULL)::INT + (freight_value IS NULL)::INT), 0)
        FROM itd WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_customers', (SELECT count(*) FROM shop_customers),
       (SELECT count(*) FROM cd WHERE customer_id IS NOT NULL),
       (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM cd),
       (SELECT count(*) FROM cd WHERE customer_id IS NULL),
       (SELECT coalesce(sum((customer_zip_code_prefix IS NULL)::INT), 0) FROM cd WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM pd),
       (SELECT count(*) FROM shop_products) - (SELECT count(*) FROM pd), 0,
       (SELECT coalesce(sum((product_name_lenght IS NULL)::INT + (product_description_lenght IS NULL)::INT
               + (product_photos_qty IS NULL)::INT + (product_weight_g IS NULL)::INT + (product_length_cm IS NULL)::INT
               + (product_height_cm IS NULL)::INT + (product_width_cm IS NULL)::INT), 0) FROM pd)
