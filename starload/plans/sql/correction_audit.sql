it AS (SELECT * FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL),
per AS (
  SELECT order_id, order_item_id,
         arg_min(price, (load_batch, ingested_at, price IS NULL, price)) AS first_price,
         arg_max(price, (load_batch, ingested_at, price IS NOT NULL, price)) AS last_price,
         min(load_batch) AS first_batch, max(load_batch) AS last_batch,
         count(DISTINCT price) AS prices
  FROM it GROUP BY 1, 2
)
SELECT order_id, order_item_id, CAST(first_price AS DECIMAL(18,2)) AS first_price,
       CAST(last_price AS DECIMAL(18,2)) AS last_price, first_batch, last_batch, prices
FROM per WHERE prices > 1
