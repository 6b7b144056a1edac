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
  WHERE pos = 1 OR prev IS DISTINCT FROM (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state))
SELECT customer_id, CAST(load_batch AS INTEGER) AS valid_from,
       CAST(lead(load_batch) OVER (PARTITION BY customer_id ORDER BY load_batch) AS INTEGER) AS valid_to,
       lead(load_batch) OVER (PARTITION BY customer_id ORDER BY load_batch) IS NULL AS is_current,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM starts
