-- uses: cleaned_inputs
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(sum(price) AS DECIMAL(18,2)) AS price_sum,
       CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight_sum,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_sum
FROM clean_layer GROUP BY 1
