per AS (
  SELECT order_id, min(order_purchase_timestamp) AS purchase, min(ingested_at) AS first_ingested,
         min(load_batch) AS first_batch
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT order_id, purchase, first_ingested, first_batch,
       CAST((year(first_ingested) * 12 + month(first_ingested)) - (year(purchase) * 12 + month(purchase)) - 1 AS INTEGER) AS months_late
FROM per
WHERE purchase IS NOT NULL
  AND (year(first_ingested) * 12 + month(first_ingested)) - (year(purchase) * 12 + month(purchase)) - 1 >= 1
