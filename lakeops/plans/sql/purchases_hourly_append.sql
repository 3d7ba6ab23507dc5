SELECT purchase_id, itemId, itemName, itemPruchasedAtTime, strftime(itemPruchasedAtTime, '%Y-%m-%d-%H') AS hour_bucket
FROM purchases WHERE batch_no IN (1, 2)
