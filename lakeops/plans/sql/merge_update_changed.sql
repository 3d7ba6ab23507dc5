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
b AS (SELECT * FROM typed WHERE batch_no = 4),
src0 AS (
    SELECT ItemId, ItemName, NumberSold FROM (
        SELECT *, row_number() OVER (PARTITION BY ItemId ORDER BY record_id DESC) AS rn FROM b WHERE ItemId IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT ItemId, ItemName, NumberSold FROM b WHERE ItemId IS NULL
),
src AS (SELECT * FROM src0 WHERE ItemId IS NOT NULL)
SELECT t.ItemId,
       CASE WHEN s.ItemId IS NOT NULL AND t.NumberSold IS DISTINCT FROM s.NumberSold THEN s.ItemName ELSE t.ItemName END AS ItemName,
       CASE WHEN s.ItemId IS NOT NULL AND t.NumberSold IS DISTINCT FROM s.NumberSold THEN s.NumberSold ELSE t.NumberSold END AS NumberSold,
       coalesce(s.ItemId IS NOT NULL AND t.NumberSold IS DISTINCT FROM s.NumberSold, false) AS changed
FROM stock_items t LEFT JOIN src s ON t.ItemId = s.ItemId
