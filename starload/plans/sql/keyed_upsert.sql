SELECT coalesce(order_id, 'nan') || '_' || coalesce(CAST(order_item_id AS VARCHAR), 'nan') AS _id,
       order_id, order_item_id, product_id, seller_id, shipping_limit_date,
       CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value,
       load_batch, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id
         ORDER BY load_batch DESC, ingested_at DESC, product_id DESC NULLS FIRST, seller_id DESC NULLS FIRST,
                  shipping_limit_date DESC NULLS FIRST, price DESC NULLS FIRST, freight_value DESC NULLS FIRST) AS rn
  FROM order_items) WHERE rn = 1
