SELECT ItemId, ItemName, NumberSold FROM stock_items WHERE NOT coalesce(ItemName = 'Pen', false)
