SELECT product_id, arg_max(product_category_name, (load_batch, product_category_name)) AS category, count(*) AS records
FROM shop_products
WHERE product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
GROUP BY 1
