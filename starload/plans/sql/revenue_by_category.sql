-- uses: cleaned_inputs
per AS (
  SELECT product_category_name, count(*) AS items, count(DISTINCT product_id) AS products,
         CAST(sum(total_price) AS DECIMAL(18,2)) AS total_sum
  FROM clean_layer GROUP BY 1
)
SELECT product_category_name, items, products, total_sum,
       CASE WHEN sum(total_sum) OVER () = 0 THEN 0.0
            ELSE CAST(total_sum AS DOUBLE) / CAST(sum(total_sum) OVER () AS DOUBLE) END AS share
FROM per
