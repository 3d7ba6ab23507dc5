WITH msg AS (
    SELECT msg_id, broker_time, value IS NULL AS value_null,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS o
    FROM inventory_messages
),
fields AS (
    SELECT msg_id, broker_time, CASE WHEN json_type(o, '$.item') = 'VARCHAR' THEN json_extract_string(o, '$.item') END AS item,
           CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END AS payload_date,
           CASE WHEN json_type(o, '$.ts') = 'VARCHAR' THEN json_extract_string(o, '$.ts') END AS ts,
           CASE WHEN json_type(o, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.quantity') AS BIGINT) END AS quantity
    FROM msg
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                THEN TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) END AS inventory_time FROM fields
),
raw AS (
    SELECT replace(payload_date, '/', '') AS date, CAST(hour(inventory_time) AS INTEGER) AS hour,
           inventory_time, quantity, item, msg_id, broker_time
    FROM parsed
    WHERE item IN (SELECT item FROM item_catalog WHERE tracked) AND (TRUE)
)
SELECT date, hour, inventory_time, quantity, item FROM raw
