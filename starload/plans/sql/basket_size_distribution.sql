-- uses: cleaned_inputs
per AS (SELECT order_id, count(*) AS n, sum(total_price) AS t FROM clean_layer GROUP BY 1)
SELECT n AS items_per_order, count(*) AS orders, CAST(sum(t) AS DECIMAL(18,2)) AS total_sum
FROM per GROUP BY 1
