-- uses: cleaned_inputs
SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_sum,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM clean_layer GROUP BY 1
