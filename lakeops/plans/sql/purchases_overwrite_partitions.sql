WITH p AS (SELECT *, strftime(itemPruchasedAtTime, '%Y-%m-%d-%H') AS hour_bucket FROM purchases),
touched AS (SELECT DISTINCT hour_bucket FROM p WHERE batch_no = 3)
SELECT purchase_id, itemId, itemName, itemPruchasedAtTime, hour_bucket FROM p
WHERE batch_no IN (1, 2) AND NOT EXISTS (SELECT 1 FROM touched t WHERE t.hour_bucket IS NOT DISTINCT FROM p.hour_bucket)
UNION ALL
SELECT purchase_id, itemId, itemName, itemPruchasedAtTime, hour_bucket FROM p WHERE batch_no = 3
