-- uses: cleaned_inputs
SELECT product_id, CAST(round(product_weight_g) AS INTEGER) AS product_weight_g,
       CAST(round(product_length_cm) AS INTEGER) AS product_length_cm,
       CAST(round(product_height_cm) AS INTEGER) AS product_height_cm,
       CAST(round(product_width_cm) AS INTEGER) AS product_width_cm
FROM c_products
