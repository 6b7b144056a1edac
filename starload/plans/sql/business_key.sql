SELECT DISTINCT order_id, order_item_id,
       coalesce(order_id, 'nan') || '_' || coalesce(CAST(order_item_id AS VARCHAR), 'nan') AS _id
FROM order_items
