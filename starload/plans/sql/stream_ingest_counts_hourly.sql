SELECT 'shop_orders' AS table_name, date_trunc('hour', ingested_at) AS window_start, count(*) AS rows,
       sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS null_keys
FROM shop_orders GROUP BY 2
UNION ALL
SELECT 'order_items', date_trunc('hour', ingested_at), count(*), sum(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END)
FROM order_items GROUP BY 2
