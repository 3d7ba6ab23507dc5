WITH msg AS (
    SELECT msg_id, broker_time, value IS NULL AS value_null,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS o
    FROM inventory_messages
)
SELECT msg_id,
       CASE WHEN json_type(o, '$.close') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.close') AS DOUBLE) END AS close,
       CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END AS date,
       CASE WHEN json_type(o, '$.day') = 'VARCHAR' THEN json_extract_string(o, '$.day') END AS day,
       CASE WHEN json_type(o, '$.high') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.high') AS DOUBLE) END AS high,
       CASE WHEN json_type(o, '$.key') = 'VARCHAR' THEN json_extract_string(o, '$.key') END AS key,
       CASE WHEN json_type(o, '$.low') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.low') AS DOUBLE) END AS low,
       CASE WHEN json_type(o, '$.month') = 'VARCHAR' THEN json_extract_string(o, '$.month') END AS month,
       CASE WHEN json_type(o, '$.open') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.open') AS DOUBLE) END AS open,
       CASE WHEN json_type(o, '$.item') = 'VARCHAR' THEN json_extract_string(o, '$.item') END AS item,
       CASE WHEN json_type(o, '$.ts') = 'VARCHAR' THEN json_extract_string(o, '$.ts') END AS ts,
       CASE WHEN json_type(o, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.quantity') AS BIGINT) END AS quantity,
       CASE WHEN json_type(o, '$.year') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.year') AS BIGINT) END AS year
FROM msg
