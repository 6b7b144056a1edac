-- uses: cleaned_inputs
SELECT 'customer' AS kind, customer_id AS id, count(*) AS fact_rows, CAST(sum(total_price) AS DECIMAL(18,2)) AS total_price_sum
FROM wide WHERE customer_id NOT IN (SELECT customer_id FROM c_customers) GROUP BY 2
UNION ALL
SELECT 'product', product_id, count(*), CAST(sum(total_price) AS DECIMAL(18,2))
FROM wide w WHERE NOT EXISTS (SELECT 1 FROM c_products p WHERE p.product_id IS NOT DISTINCT FROM w.product_id)
GROUP BY 2
