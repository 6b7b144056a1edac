-- uses: cleaned_inputs
cand AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM wide)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id ASC NULLS LAST,
         customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
  FROM cand) WHERE rn = 1
