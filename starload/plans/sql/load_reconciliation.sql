-- uses: cleaned_inputs
delivered AS (
  SELECT CASE WHEN order_id = '' OR order_id IN ('NA','N/A','n/a','NULL','null','None','NaN','nan','#N/A','#NA','<NA>') THEN NULL ELSE order_id END AS order_id,
         * EXCLUDE (order_id)
  FROM order_items),
each_item AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id, order_item_id
      ORDER BY load_batch DESC, ingested_at DESC, product_id DESC NULLS FIRST, seller_id DESC NULLS FIRST,
               shipping_limit_date DESC NULLS FIRST, price DESC NULLS FIRST, freight_value DESC NULLS FIRST) AS rn
    FROM delivered WHERE order_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT DISTINCT * FROM delivered WHERE order_id IS NULL)
SELECT load_batch,
       CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN order_id NOT IN (SELECT order_id FROM o_prep WHERE order_id IS NOT NULL) THEN 'no_header'
            WHEN order_id NOT IN (SELECT order_id FROM c_orders) THEN 'no_customer'
            ELSE 'in_fact' END AS outcome,
       count(*) AS items, CAST(sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS DECIMAL(18,2)) AS value
FROM each_item GROUP BY 1, 2
