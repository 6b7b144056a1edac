-- uses: cleaned_inputs
SELECT order_id, count(*) AS items, count(DISTINCT product_id) AS products,
       CAST(sum(price) AS DECIMAL(18,2)) AS price_sum, CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight_sum,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_sum
FROM clean_layer GROUP BY 1
