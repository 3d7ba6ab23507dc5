SELECT ItemId, ItemName, NumberSold FROM stock_items WHERE NumberSold >= 50
