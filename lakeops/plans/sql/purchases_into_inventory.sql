WITH sold AS (
    SELECT itemId, count(*) AS units,
           (array_agg(itemName ORDER BY itemPruchasedAtTime DESC NULLS LAST, purchase_id DESC))[1] AS name
    FROM purchases WHERE itemId IS NOT NULL AND batch_no IN (1, 2, 3) GROUP BY itemId
)
SELECT coalesce(i.ItemId, s.itemId) AS ItemId, CASE WHEN i.ItemId IS NULL THEN s.name ELSE i.ItemName END AS ItemName,
       CAST(CASE WHEN s.units IS NULL THEN i.NumberSold ELSE coalesce(i.NumberSold, 0) + s.units END AS BIGINT) AS NumberSold
FROM stock_items i FULL JOIN sold s ON s.itemId = i.ItemId
