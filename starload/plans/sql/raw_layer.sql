SELECT 'orders_raw' AS raw_table, order_id AS key_1, CAST(NULL AS INTEGER) AS key_2,
       coalesce(order_id, 'nan') AS _id, load_batch FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_batch DESC, ingested_at DESC,
         customer_id DESC NULLS FIRST, order_status DESC NULLS FIRST, order_purchase_timestamp DESC NULLS FIRST,
         order_approved_at DESC NULLS FIRST, order_delivered_carrier_date DESC NULLS FIRST,
         order_delivered_customer_date DESC NULLS FIRST, order_estimated_delivery_date DESC NULLS FIRST) AS rn
  FROM shop_orders) WHERE rn = 1
UNION ALL
SELECT 'order_items_raw', order_id, order_item_id,
       coalesce(order_id, 'nan') || '_' || coalesce(CAST(order_item_id AS VARCHAR), 'nan'), load_batch FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY load_batch DESC, ingested_at DESC,
         product_id DESC NULLS FIRST, seller_id DESC NULLS FIRST, shipping_limit_date DESC NULLS FIRST,
         price DESC NULLS FIRST, freight_value DESC NULLS FIRST) AS rn
  FROM order_items) WHERE rn = 1
UNION ALL
SELECT 'customers_raw', customer_id, CAST(NULL AS INTEGER), coalesce(customer_id, 'nan'), load_batch FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_batch DESC,
         customer_unique_id DESC NULLS FIRST, customer_zip_code_prefix DESC NULLS FIRST,
         customer_city DESC NULLS FIRST, customer_state DESC NULLS FIRST) AS rn
  FROM shop_customers) WHERE rn = 1
UNION ALL
SELECT 'products_raw', product_id, CAST(NULL AS INTEGER), coalesce(product_id, 'nan'), load_batch FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY load_batch DESC,
         product_category_name DESC NULLS FIRST, product_name_lenght DESC NULLS FIRST,
         product_description_lenght DESC NULLS FIRST, product_photos_qty DESC NULLS FIRST,
         product_weight_g DESC NULLS FIRST, product_length_cm DESC NULLS FIRST,
         product_height_cm DESC NULLS FIRST, product_width_cm DESC NULLS FIRST) AS rn
  FROM shop_products) WHERE rn = 1
