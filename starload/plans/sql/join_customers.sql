-- uses: cleaned_inputs
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM c_orders o
JOIN c_items i ON o.order_id = i.order_id
LEFT JOIN c_customers c ON o.customer_id = c.customer_id
