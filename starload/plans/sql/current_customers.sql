-- uses: cleaned_inputs
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY load_batch DESC, customer_unique_id DESC NULLS FIRST, customer_zip_code_prefix DESC NULLS FIRST,
             customer_city DESC NULLS FIRST, customer_state DESC NULLS FIRST) AS rn
  FROM c_customers
),
moves AS (
  SELECT customer_id, count(*) - 1 AS moves
  FROM (SELECT DISTINCT customer_id, customer_zip_code_prefix, customer_city FROM c_customers) GROUP BY 1
)
SELECT r.customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, load_batch, m.moves
FROM ranked r JOIN moves m USING (customer_id) WHERE rn = 1
