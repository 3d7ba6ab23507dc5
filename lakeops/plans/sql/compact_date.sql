WITH msg AS (
    SELECT msg_id, broker_time, value IS NULL AS value_null,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS o
    FROM inventory_messages
),
fields AS (SELECT msg_id, CASE WHEN json_type(o, '$.item') = 'VARCHAR' THEN json_extract_string(o, '$.item') END AS item,
           CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END AS payload_date,
           CASE WHEN json_type(o, '$.ts') = 'VARCHAR' THEN json_extract_string(o, '$.ts') END AS ts,
           CASE WHEN json_type(o, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.quantity') AS BIGINT) END AS quantity FROM msg)
SELECT msg_id, payload_date, replace(payload_date, '/', '') AS date FROM fields
