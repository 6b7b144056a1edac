-- uses: cleaned_inputs
SELECT order_id, order_item_id, customer_id, product_id, order_purchase_timestamp, total_price FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY customer_id ASC NULLS LAST,
         product_id ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, total_price ASC NULLS LAST) AS rn
  FROM wide) WHERE rn = 1
