SELECT customer_id, count(*) AS records, min(load_batch) AS first_batch
FROM shop_customers
WHERE customer_id NOT IN (SELECT customer_id FROM shop_orders WHERE customer_id IS NOT NULL)
GROUP BY 1
