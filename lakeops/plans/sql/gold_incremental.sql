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
),
seeded AS (SELECT * FROM raw WHERE item = 'SPRING_WATER' AND hour = 9
           AND broker_time < TIMESTAMP '2025-03-08 00:00:00'),
prior AS (
    SELECT date, hour, inventory_time, quantity, item FROM (
        SELECT *, row_number() OVER (PARTITION BY item, inventory_time
                                     ORDER BY quantity DESC NULLS LAST, date ASC NULLS LAST) AS rn
        FROM seeded WHERE inventory_time IS NOT NULL) WHERE rn = 1
),
before2 AS (SELECT * FROM raw WHERE broker_time < TIMESTAMP '2025-03-15 00:00:00'),
marks AS (SELECT item, max(inventory_time) AS m FROM prior GROUP BY item),
admissible AS (
    SELECT b.* FROM before2 b LEFT JOIN marks k ON b.item = k.item
    WHERE b.inventory_time IS NOT NULL AND (k.m IS NULL OR b.inventory_time > k.m)
),
admitted AS (
    SELECT date, hour, inventory_time, quantity, item FROM (
        SELECT *, row_number() OVER (PARTITION BY item, inventory_time
                                     ORDER BY quantity DESC NULLS LAST, date ASC NULLS LAST) AS rn
        FROM admissible WHERE inventory_time IS NOT NULL) WHERE rn = 1
),
unioned AS (SELECT * FROM prior UNION ALL SELECT * FROM admitted),
trend AS (
    SELECT *, coalesce(lead(quantity) OVER (PARTITION BY item ORDER BY inventory_time ASC NULLS FIRST, quantity ASC NULLS FIRST), quantity) AS next_quantity
    FROM unioned
),
silver AS (SELECT date, hour, inventory_time, quantity, item, next_quantity,
       quantity - next_quantity AS quantity_difference,
       CASE WHEN quantity - next_quantity > 0 THEN 'rise' WHEN quantity - next_quantity = 0 THEN 'no_change' ELSE 'drop' END AS quantity_rise_or_drop FROM trend)
SELECT item, date, CAST(sum(quantity) AS BIGINT) AS total_quantity, max(inventory_time) AS last_updated_at
FROM silver GROUP BY item, date
