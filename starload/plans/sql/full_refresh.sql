-- uses: cleaned_inputs
SELECT order_id || '_' || CAST(order_item_id AS VARCHAR) AS _id, * FROM wide
