-- uses: cleaned_inputs
per AS (
  SELECT product_id, count(*) AS items, CAST(sum(total_price) AS DECIMAL(18,2)) AS total_sum
  FROM clean_layer WHERE product_id IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_sum DESC, product_id ASC) AS INTEGER) AS rank,
         product_id, items, total_sum FROM per)
WHERE rank <= 10
