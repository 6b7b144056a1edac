-- uses: cleaned_inputs
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY load_batch DESC, ingested_at DESC, customer_id DESC NULLS FIRST, order_status DESC NULLS FIRST,
             order_purchase_timestamp DESC NULLS FIRST, order_approved_at DESC NULLS FIRST,
             order_delivered_carrier_date DESC NULLS FIRST, order_delivered_customer_date DESC NULLS FIRST,
             order_estimated_delivery_date DESC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY order_id) AS versions
  FROM c_orders
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       load_batch, versions
FROM ranked WHERE rn = 1
