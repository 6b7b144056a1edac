-- uses: cleaned_inputs
people AS (
  SELECT customer_unique_id, CAST(max(order_purchase_timestamp) AS DATE) AS last_day,
         count(DISTINCT order_id) AS orders, CAST(sum(total_price) AS DECIMAL(18,2)) AS total_sum
  FROM clean_layer WHERE customer_unique_id IS NOT NULL
  GROUP BY 1 HAVING max(order_purchase_timestamp) IS NOT NULL)
SELECT customer_unique_id, CAST((SELECT max(last_day) FROM people) - last_day AS INTEGER) AS recency_days,
       orders, total_sum,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_sum) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM people
