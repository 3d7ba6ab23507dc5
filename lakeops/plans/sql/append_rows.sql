WITH rec AS (
    SELECT record_id, batch_no, record,
           CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record END AS o
    FROM inventory_batches
),
typed AS (
    SELECT record_id, batch_no,
           CASE WHEN json_type(o, '$.ItemId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.ItemId') AS BIGINT) END AS ItemId,
           CASE WHEN json_type(o, '$.ItemName') = 'VARCHAR' THEN json_extract_string(o, '$.ItemName') END AS ItemName,
           CASE WHEN json_type(o, '$.NumberSold') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.NumberSold') AS INTEGER) END AS NumberSold
    FROM rec WHERE o IS NOT NULL
)
SELECT ItemId, ItemName, NumberSold FROM stock_items
UNION ALL
SELECT ItemId, ItemName, NumberSold FROM typed WHERE batch_no = 1
