-- uses: cleaned_inputs
co AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY load_batch DESC, ingested_at DESC, customer_id DESC NULLS FIRST, order_status DESC NULLS FIRST,
               order_purchase_timestamp DESC NULLS FIRST, order_approved_at DESC NULLS FIRST,
               order_delivered_carrier_date DESC NULLS FIRST, order_delivered_customer_date DESC NULLS FIRST,
               order_estimated_delivery_date DESC NULLS FIRST) AS rn
    FROM c_orders) WHERE rn = 1),
cc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY load_batch DESC, customer_unique_id DESC NULLS FIRST, customer_zip_code_prefix DESC NULLS FIRST,
               customer_city DESC NULLS FIRST, customer_state DESC NULLS FIRST) AS rn
    FROM c_customers) WHERE rn = 1)
SELECT cc.customer_state, count(*) AS delivered,
       sum(CASE WHEN CAST(co.order_delivered_customer_date AS DATE) > CAST(co.order_estimated_delivery_date AS DATE) THEN 1 ELSE 0 END) AS late,
       CAST(sum(CASE WHEN CAST(co.order_delivered_customer_date AS DATE) > CAST(co.order_estimated_delivery_date AS DATE) THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS late_rate,
       avg(epoch(co.order_delivered_customer_date - co.order_purchase_timestamp) / 86400.0) AS avg_days
FROM co LEFT JOIN cc ON co.customer_id = cc.customer_id
WHERE co.order_delivered_customer_date IS NOT NULL
GROUP BY 1
