-- uses: cleaned_inputs
cand AS (
  SELECT DISTINCT product_id, product_category_name,
         CAST(round(product_weight_g) AS INTEGER) AS product_weight_g,
         CAST(round(product_length_cm) AS INTEGER) AS product_length_cm,
         CAST(round(product_height_cm) AS INTEGER) AS product_height_cm,
         CAST(round(product_width_cm) AS INTEGER) AS product_width_cm
  FROM wide)
SELECT product_id, product_category_name, product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_category_name ASC NULLS LAST,
         product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST, product_height_cm ASC NULLS LAST,
         product_width_cm ASC NULLS LAST) AS rn
  FROM cand) WHERE rn = 1
