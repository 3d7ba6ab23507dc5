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
),
latest AS (
    SELECT ItemId, ItemName, NumberSold FROM (
        SELECT *, row_number() OVER (PARTITION BY ItemId ORDER BY batch_no DESC, record_id DESC) AS rn
        FROM typed WHERE ItemId IS NOT NULL) WHERE rn = 1
)
SELECT s.ItemId, CASE WHEN l.ItemId IS NOT NULL THEN l.ItemName ELSE s.ItemName END AS ItemName,
       CASE WHEN l.ItemId IS NOT NULL THEN l.NumberSold ELSE s.NumberSold END AS NumberSold
FROM stock_items s LEFT JOIN latest l ON s.ItemId = l.ItemId
UNION ALL
SELECT ItemId, ItemName, NumberSold FROM latest WHERE ItemId NOT IN (SELECT ItemId FROM stock_items WHERE ItemId IS NOT NULL)
UNION ALL
SELECT ItemId, ItemName, NumberSold FROM typed WHERE ItemId IS NULL
