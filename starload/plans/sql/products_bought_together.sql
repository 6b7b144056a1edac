-- uses: cleaned_inputs
sold AS (SELECT DISTINCT order_id, product_id FROM clean_layer WHERE product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS orders FROM sold GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
  FROM sold a JOIN sold b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b,
       CAST(orders_both AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM sold)
         / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
