-- uses: cleaned_inputs
SELECT customer_unique_id, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_sum,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
       count(DISTINCT order_id) >= 2 AS "repeat"
FROM clean_layer WHERE customer_unique_id IS NOT NULL GROUP BY 1
