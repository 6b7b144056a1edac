-- uses: cleaned_inputs
SELECT order_id, order_item_id, price, freight_value, CAST(price + freight_value AS DECIMAL(18,2)) AS total_price
FROM c_items
