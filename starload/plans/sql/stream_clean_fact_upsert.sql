-- uses: cleaned_inputs
SELECT order_id, order_item_id, order_status, total_price FROM clean_layer
