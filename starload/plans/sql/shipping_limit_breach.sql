-- uses: cleaned_inputs
SELECT seller_id, count(*) AS checked,
       sum(CASE WHEN order_delivered_carrier_date > shipping_limit_date THEN 1 ELSE 0 END) AS breached,
       CAST(sum(CASE WHEN order_delivered_carrier_date > shipping_limit_date THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS breach_rate
FROM clean_layer
WHERE shipping_limit_date IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
GROUP BY 1
