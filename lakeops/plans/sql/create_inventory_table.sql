SELECT ItemId, ItemName, NumberSold FROM stock_items
