-- uses: cleaned_inputs
st AS (
  SELECT customer_id, load_batch, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, load_batch ORDER BY customer_unique_id DESC NULLS FIRST,
           customer_zip_code_prefix DESC NULLS FIRST, customer_city DESC NULLS FIRST, customer_state DESC NULLS FIRST) AS rn
    FROM c_customers) WHERE rn = 1),
flagged AS (
  SELECT *, lag((customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
            OVER (PARTITION BY customer_id ORDER BY load_batch) AS prev,
         row_number() OVER (PARTITION BY customer_id ORDER BY load_batch) AS pos
  FROM st),
starts AS (
  SELECT * FROM flagged
  WHERE pos = 1 OR prev IS DISTINCT FROM (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)),
versions AS (
  SELECT customer_id, load_batch AS valid_from, customer_city, customer_state,
         lead(load_batch) OVER (PARTITION BY customer_id ORDER BY load_batch) AS valid_to,
         row_number() OVER (PARTITION BY customer_id ORDER BY load_batch) AS pos
  FROM starts),
drops AS (SELECT order_id, min(load_batch) AS arrived FROM o_prep WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT l.order_id, l.order_item_id, l.customer_id, CAST(v.valid_from AS INTEGER) AS valid_from,
       v.customer_city, v.customer_state, l.total_price
FROM clean_layer l JOIN drops USING (order_id)
LEFT JOIN versions v ON v.customer_id = l.customer_id AND (v.pos = 1 OR v.valid_from <= arrived)
     AND (v.valid_to IS NULL OR arrived < v.valid_to)
