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
), stock AS (SELECT ItemId, ItemName, NumberSold FROM stock_items),
v1 AS (SELECT * FROM stock UNION ALL SELECT ItemId, ItemName, NumberSold FROM typed WHERE batch_no = 1),
v2 AS (SELECT ItemId, ItemName, CAST(CASE WHEN ItemName = 'Pen' THEN NumberSold - 1 ELSE NumberSold END AS INTEGER) AS NumberSold FROM v1),
b2 AS (SELECT * FROM typed WHERE batch_no = 2),
src AS (
    SELECT ItemId, ItemName, NumberSold FROM (
        SELECT *, row_number() OVER (PARTITION BY ItemId ORDER BY record_id DESC) AS rn FROM b2 WHERE ItemId IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT ItemId, ItemName, NumberSold FROM b2 WHERE ItemId IS NULL
),
v3 AS (
    SELECT t.ItemId, CASE WHEN s.ItemId IS NOT NULL THEN s.ItemName ELSE t.ItemName END AS ItemName,
           CASE WHEN s.ItemId IS NOT NULL THEN s.NumberSold ELSE t.NumberSold END AS NumberSold
    FROM v2 t LEFT JOIN (SELECT * FROM src WHERE ItemId IS NOT NULL) s ON t.ItemId = s.ItemId
    UNION ALL
    SELECT ItemId, ItemName, NumberSold FROM src s
    WHERE s.ItemId IS NULL OR s.ItemId NOT IN (SELECT ItemId FROM v2 WHERE ItemId IS NOT NULL)
),
v4 AS (SELECT * FROM v3 WHERE NOT coalesce(ItemName = 'Pen', false))
SELECT * FROM v4
