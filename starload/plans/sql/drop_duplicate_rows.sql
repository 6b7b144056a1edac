SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value,
       load_batch, ingested_at
FROM order_items
