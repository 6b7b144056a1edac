-- uses: cleaned_inputs
pm AS (
  SELECT DISTINCT customer_unique_id,
         year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) AS m
  FROM clean_layer
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
first_m AS (SELECT customer_unique_id, min(m) AS c FROM pm GROUP BY 1),
sizes AS (SELECT c, count(*) AS cohort_size FROM first_m GROUP BY 1)
SELECT printf('%04d-%02d', CAST((f.c - 1) // 12 AS INTEGER), CAST((f.c - 1) % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(pm.m - f.c AS INTEGER) AS month_offset, count(*) AS buyers, any_value(s.cohort_size) AS cohort_size
FROM pm JOIN first_m f USING (customer_unique_id) JOIN sizes s ON s.c = f.c
GROUP BY f.c, pm.m - f.c
