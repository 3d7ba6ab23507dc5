SELECT purchase_id, itemId, itemName, itemPruchasedAtTime FROM purchases
WHERE itemPruchasedAtTime >= TIMESTAMP '2025-03-10 00:00:00' AND itemPruchasedAtTime < TIMESTAMP '2025-03-11 00:00:00'
