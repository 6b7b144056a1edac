-- uses: cleaned_inputs
SELECT * FROM c_orders
