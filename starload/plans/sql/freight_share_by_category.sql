-- uses: cleaned_inputs
SELECT product_category_name, CAST(sum(price) AS DECIMAL(18,2)) AS price_sum,
       CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight_sum,
       CASE WHEN sum(price) = 0 THEN NULL ELSE CAST(sum(freight_value) AS DOUBLE) / CAST(sum(price) AS DOUBLE) END AS freight_ratio,
       avg(product_weight_g) AS avg_weight_g
FROM clean_layer GROUP BY 1
