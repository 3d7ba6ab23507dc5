SELECT CAST(row_number() OVER (ORDER BY ItemName ASC NULLS FIRST, ItemId ASC NULLS FIRST) AS BIGINT) AS pos,
       ItemId, ItemName, NumberSold
FROM stock_items
