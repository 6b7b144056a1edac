-- uses: cleaned_inputs
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY load_batch DESC, ingested_at DESC, customer_id DESC NULLS FIRST, order_status DESC NULLS FIRST,
               order_purchase_timestamp DESC NULLS FIRST, order_approved_at DESC NULLS FIRST,
               order_delivered_carrier_date DESC NULLS FIRST, order_delivered_customer_date DESC NULLS FIRST,
               order_estimated_delivery_date DESC NULLS FIRST) AS rn
    FROM c_orders) WHERE rn = 1
)
SELECT lower(regexp_replace(order_status, '^\s+|\s+$', '', 'g')) AS status, count(*) AS orders,
       count(order_delivered_customer_date) AS with_delivery
FROM cur GROUP BY 1
