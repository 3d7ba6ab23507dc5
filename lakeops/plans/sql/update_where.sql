SELECT ItemId, ItemName,
       CAST(CASE WHEN ItemName = 'Pen' THEN NumberSold - 1 ELSE NumberSold END AS INTEGER) AS NumberSold
FROM stock_items
