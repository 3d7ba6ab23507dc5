WITH typed AS (
    SELECT record_id, batch_no,
           CASE WHEN json_type(record, '$.ItemId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(record, '$.ItemId') AS BIGINT) END AS ItemId,
           CASE WHEN json_type(record, '$.ItemName') = 'VARCHAR' THEN json_extract_string(record, '$.ItemName') END AS ItemName,
           CASE WHEN json_type(record, '$.NumberSold') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(record, '$.NumberSold') AS INTEGER) END AS NumberSold
    FROM (SELECT record_id, batch_no, CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record END AS record FROM inventory_batches)
    WHERE record IS NOT NULL
),
writes AS (
    SELECT ItemId, ItemName, NumberSold, batch_no, record_id FROM typed WHERE ItemId IS NOT NULL
    UNION ALL SELECT ItemId, ItemName, NumberSold, 0, 0 FROM stock_items
),
merged AS (SELECT * FROM writes QUALIFY row_number() OVER (PARTITION BY ItemId ORDER BY batch_no DESC, record_id DESC) = 1),
without AS (SELECT * FROM writes WHERE batch_no <> 5 QUALIFY row_number() OVER (PARTITION BY ItemId ORDER BY batch_no DESC, record_id DESC) = 1)
SELECT m.ItemId, CASE WHEN w.ItemId IS NULL THEN 'remove' ELSE 'revert' END AS action, m.ItemName AS withdrawn_name,
       m.NumberSold AS withdrawn_sold, w.ItemName AS restored_name, w.NumberSold AS restored_sold
FROM merged m LEFT JOIN without w ON w.ItemId = m.ItemId
WHERE w.ItemId IS NULL OR m.ItemName IS DISTINCT FROM w.ItemName OR m.NumberSold IS DISTINCT FROM w.NumberSold
UNION ALL
SELECT ItemId, 'remove', ItemName, NumberSold, NULL, NULL FROM typed WHERE ItemId IS NULL AND batch_no = 5
