-- uses: cleaned_inputs
SELECT customer_state, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers,
       count(*) AS items, CAST(sum(total_price) AS DECIMAL(18,2)) AS total_sum
FROM clean_layer GROUP BY 1
