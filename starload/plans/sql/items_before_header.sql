hdr AS (SELECT order_id, min(load_batch) AS header_batch FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1),
it AS (SELECT DISTINCT order_id, order_item_id, load_batch AS item_batch FROM order_items WHERE order_id IS NOT NULL)
SELECT it.order_id, it.order_item_id, it.item_batch, hdr.header_batch, hdr.header_batch - it.item_batch AS lag
FROM it JOIN hdr USING (order_id) WHERE it.item_batch < hdr.header_batch
