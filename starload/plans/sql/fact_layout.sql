-- uses: cleaned_inputs
fact AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY customer_id ASC NULLS LAST,
           product_id ASC NULLS LAST, order_purchase_timestamp ASC NULLS LAST, total_price ASC NULLS LAST) AS rn
    FROM wide) WHERE rn = 1)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month, count(*) AS rows,
       count(DISTINCT customer_id) AS customers, count(DISTINCT product_id) AS products,
       CAST(sum(total_price) AS DECIMAL(18,2)) AS total_price_sum
FROM fact GROUP BY 1
