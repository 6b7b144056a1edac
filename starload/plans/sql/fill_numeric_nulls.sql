SELECT product_id, product_category_name,
       coalesce(product_name_lenght, 0) AS product_name_lenght,
       coalesce(product_description_lenght, 0) AS product_description_lenght,
       coalesce(product_photos_qty, 0) AS product_photos_qty,
       coalesce(product_weight_g, 0) AS product_weight_g, coalesce(product_length_cm, 0) AS product_length_cm,
       coalesce(product_height_cm, 0) AS product_height_cm, coalesce(product_width_cm, 0) AS product_width_cm,
       coalesce(load_batch, 0) AS load_batch
FROM shop_products
