-- uses: cleaned_inputs
SELECT order_id, order_item_id, customer_id, product_id, order_purchase_timestamp, total_price FROM wide
