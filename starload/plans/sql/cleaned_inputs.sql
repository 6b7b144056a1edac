-- The four cleaned inputs, the wide fact with its landing, and the clean layer.
-- Missing-value tokens: NA, N/A, n/a, NULL, null, None, NaN, nan, #N/A, #NA, <NA>.
o_prep AS (
  SELECT
    CASE WHEN order_id = '' OR order_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE order_id END AS order_id,
    CASE WHEN customer_id = '' OR customer_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN order_status = '' OR order_status IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE order_status END AS order_status,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date, load_batch, ingested_at
  FROM shop_orders
),
c_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
                   order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
      ORDER BY load_batch DESC, ingested_at DESC) AS rn
    FROM o_prep)
  WHERE rn = 1 AND order_id IS NOT NULL AND customer_id IS NOT NULL
),
c_items AS (
  SELECT order_id, coalesce(order_item_id, 0) AS order_item_id, product_id, seller_id, shipping_limit_date,
         CAST(coalesce(price, 0) AS DECIMAL(18,2)) AS price,
         CAST(coalesce(freight_value, 0) AS DECIMAL(18,2)) AS freight_value, load_batch, ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
      ORDER BY load_batch DESC, ingested_at DESC) AS rn
    FROM order_items)
  WHERE rn = 1 AND order_id IS NOT NULL
),
cu_prep AS (
  SELECT
    CASE WHEN customer_id = '' OR customer_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN customer_unique_id = '' OR customer_unique_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE customer_unique_id END AS customer_unique_id,
    CAST(CASE WHEN customer_zip_code_prefix = '' OR customer_zip_code_prefix IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE customer_zip_code_prefix END AS INTEGER) AS customer_zip_code_prefix,
    CASE WHEN customer_city = '' OR customer_city IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE customer_city END AS customer_city,
    CASE WHEN customer_state = '' OR customer_state IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE customer_state END AS customer_state,
    load_batch
  FROM shop_customers
),
c_customers AS (
  SELECT customer_id, customer_unique_id, coalesce(customer_zip_code_prefix, 0) AS customer_zip_code_prefix,
         customer_city, customer_state, load_batch
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
      ORDER BY load_batch DESC) AS rn
    FROM cu_prep)
  WHERE rn = 1 AND customer_id IS NOT NULL
),
p_prep AS (
  SELECT product_id,
    CASE WHEN product_category_name = '' OR product_category_name IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE product_category_name END AS product_category_name,
    product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g,
    product_length_cm, product_height_cm, product_width_cm, load_batch
  FROM shop_products
),
c_products AS (
  SELECT product_id, product_category_name,
         coalesce(product_name_lenght, 0) AS product_name_lenght,
         coalesce(product_description_lenght, 0) AS product_description_lenght,
         coalesce(product_photos_qty, 0) AS product_photos_qty,
         coalesce(product_weight_g, 0) AS product_weight_g,
         coalesce(product_length_cm, 0) AS product_length_cm,
         coalesce(product_height_cm, 0) AS product_height_cm,
         coalesce(product_width_cm, 0) AS product_width_cm, load_batch
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY product_id, product_category_name, product_name_lenght, product_description_lenght,
                   product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
      ORDER BY load_batch DESC) AS rn
    FROM p_prep)
  WHERE rn = 1
),
wide_l AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
         c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         p.product_category_name, p.product_name_lenght, p.product_description_lenght, p.product_photos_qty,
         p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm,
         CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS total_price,
         i.load_batch AS _item_batch, i.ingested_at AS _item_ingested,
         o.load_batch AS _order_batch, o.ingested_at AS _order_ingested,
         c.load_batch AS _customer_batch, p.load_batch AS _product_batch
  FROM c_orders o
  JOIN c_items i ON o.order_id = i.order_id
  LEFT JOIN c_customers c ON o.customer_id = c.customer_id
  LEFT JOIN c_products p ON i.product_id IS NOT DISTINCT FROM p.product_id
),
wide AS (
  SELECT * EXCLUDE (_item_batch, _item_ingested, _order_batch, _order_ingested, _customer_batch, _product_batch)
  FROM wide_l
),
clean_layer AS (
  SELECT order_id || '_' || CAST(order_item_id AS VARCHAR) AS _id, * EXCLUDE (rn, _item_batch, _item_ingested, _order_batch, _order_ingested, _customer_batch, _product_batch)
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, order_item_id
      ORDER BY _item_batch DESC, _item_ingested DESC, _order_batch DESC, _order_ingested DESC,
               _customer_batch DESC NULLS LAST, _product_batch DESC NULLS LAST,
               customer_id DESC NULLS FIRST, order_status DESC NULLS FIRST,
               order_purchase_timestamp DESC NULLS FIRST, order_approved_at DESC NULLS FIRST,
               order_delivered_carrier_date DESC NULLS FIRST, order_delivered_customer_date DESC NULLS FIRST,
               order_estimated_delivery_date DESC NULLS FIRST, product_id DESC NULLS FIRST,
               seller_id DESC NULLS FIRST, shipping_limit_date DESC NULLS FIRST, price DESC NULLS FIRST,
               freight_value DESC NULLS FIRST, customer_unique_id DESC NULLS FIRST,
               customer_zip_code_prefix DESC NULLS FIRST, customer_city DESC NULLS FIRST,
               customer_state DESC NULLS FIRST, product_category_name DESC NULLS FIRST,
               product_name_lenght DESC NULLS FIRST, product_description_lenght DESC NULLS FIRST,
               product_photos_qty DESC NULLS FIRST, product_weight_g DESC NULLS FIRST,
               product_length_cm DESC NULLS FIRST, product_height_cm DESC NULLS FIRST,
               product_width_cm DESC NULLS FIRST, total_price DESC NULLS FIRST) AS rn
    FROM wide_l)
  WHERE rn = 1
)
