-- uses: cleaned_inputs
per_drop AS (
  SELECT DISTINCT customer_id, customer_unique_id, coalesce(customer_zip_code_prefix, 0) AS customer_zip_code_prefix,
         customer_city, customer_state, load_batch
  FROM cu_prep WHERE customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(load_batch) AS first_batch FROM per_drop GROUP BY 1)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       CAST(first_batch AS INTEGER) AS first_batch FROM (
  SELECT p.*, f.first_batch, row_number() OVER (PARTITION BY p.customer_id ORDER BY customer_unique_id ASC NULLS LAST,
         customer_zip_code_prefix ASC NULLS LAST, customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS rn
  FROM per_drop p JOIN firsts f ON p.customer_id = f.customer_id AND p.load_batch = f.first_batch)
WHERE rn = 1
