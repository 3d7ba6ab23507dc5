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
seeded AS (SELECT * FROM raw WHERE broker_time < TIMESTAMP '2025-03-08 00:00:00' AND item = 'SPRING_WATER' AND hour = 9),
s1 AS (
    SELECT date, hour, inventory_time, quantity, item FROM (
        SELECT *, row_number() OVER (PARTITION BY item, inventory_time
                                     ORDER BY quantity DESC NULLS LAST, date ASC NULLS LAST) AS rn
        FROM seeded WHERE inventory_time IS NOT NULL) WHERE rn = 1
),
m1 AS (SELECT item, max(inventory_time) AS m FROM s1 GROUP BY item),
adm2 AS (
    SELECT r.* FROM raw r LEFT JOIN m1 ON r.item = m1.item
    WHERE r.broker_time < TIMESTAMP '2025-03-15 00:00:00' AND r.inventory_time IS NOT NULL AND (m1.m IS NULL OR r.inventory_time > m1.m)
),
a2 AS (
    SELECT date, hour, inventory_time, quantity, item FROM (
        SELECT *, row_number() OVER (PARTITION BY item, inventory_time
                                     ORDER BY quantity DESC NULLS LAST, date ASC NULLS LAST) AS rn
        FROM adm2 WHERE inventory_time IS NOT NULL) WHERE rn = 1
),
s2 AS (SELECT * FROM s1 UNION ALL SELECT * FROM a2),
t1 AS (
    SELECT *, coalesce(lead(quantity) OVER (PARTITION BY item ORDER BY inventory_time ASC NULLS FIRST, quantity ASC NULLS FIRST), quantity) AS next_quantity
    FROM s1
),
t2 AS (
    SELECT *, coalesce(lead(quantity) OVER (PARTITION BY item ORDER BY inventory_time ASC NULLS FIRST, quantity ASC NULLS FIRST), quantity) AS next_quantity
    FROM s2
),
silver1 AS (SELECT date, hour, inventory_time, quantity, item, next_quantity,
       quantity - next_quantity AS quantity_difference,
       CASE WHEN quantity - next_quantity > 0 THEN 'rise' WHEN quantity - next_quantity = 0 THEN 'no_change' ELSE 'drop' END AS quantity_rise_or_drop FROM t1),
silver2 AS (SELECT date, hour, inventory_time, quantity, item, next_quantity,
       quantity - next_quantity AS quantity_difference,
       CASE WHEN quantity - next_quantity > 0 THEN 'rise' WHEN quantity - next_quantity = 0 THEN 'no_change' ELSE 'drop' END AS quantity_rise_or_drop FROM t2),
gold1 AS (SELECT item, date, CAST(sum(quantity) AS BIGINT) AS total_quantity, max(inventory_time) AS last_updated_at
          FROM s1 GROUP BY item, date),
pairs AS (
    SELECT s.item, s.date, s.inventory_time, s.quantity, g.date AS gold_date, g.total_quantity, g.last_updated_at
    FROM silver2 s JOIN gold1 g ON s.item = g.item AND s.inventory_time > g.last_updated_at
),
per_time AS (
    SELECT item, date, inventory_time, sum(quantity) AS agg,
           arg_max(total_quantity, (last_updated_at, total_quantity)) AS chosen_total
    FROM pairs GROUP BY item, date, inventory_time
),
newest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item, date ORDER BY inventory_time DESC) AS rn FROM per_time)
    WHERE rn = 1
),
changed AS (
    SELECT item, date, CAST(chosen_total + agg AS BIGINT) AS total_quantity, inventory_time AS last_updated_at FROM newest
    UNION ALL
    SELECT item, date, CAST(sum(quantity) AS BIGINT), max(inventory_time) FROM silver2
    WHERE item NOT IN (SELECT item FROM gold1) GROUP BY item, date
)
SELECT * FROM gold1 g
WHERE NOT EXISTS (SELECT 1 FROM changed c WHERE c.item = g.item AND c.date IS NOT DISTINCT FROM g.date)
UNION ALL
SELECT * FROM changed
