WITH msg AS (
    SELECT msg_id, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS o FROM inventory_messages
),
fields AS (
    SELECT msg_id, CASE WHEN json_type(o, '$.item') = 'VARCHAR' THEN json_extract_string(o, '$.item') END AS written,
           CASE WHEN json_type(o, '$.date') = 'VARCHAR' THEN json_extract_string(o, '$.date') END AS payload_date,
           CASE WHEN json_type(o, '$.ts') = 'VARCHAR' THEN json_extract_string(o, '$.ts') END AS ts,
           json_type(o, '$.quantity') AS kind, json_extract_string(o, '$.quantity') AS number
    FROM msg WHERE o IS NOT NULL
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) END AS strict_time,
           CASE WHEN regexp_full_match(ts, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}') THEN try_strptime(ts, '%d/%m/%Y %H:%M:%S') END AS other_time,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(number AS BIGINT) END AS strict_number,
           CASE WHEN kind = 'VARCHAR' AND regexp_full_match(number, '-?[0-9]+') THEN TRY_CAST(number AS BIGINT) END AS other_number
    FROM fields
),
codes AS (SELECT lower(trim(item, ' ')) AS plain, min(item) AS item FROM item_catalog GROUP BY 1 HAVING count(DISTINCT item) = 1),
found AS (
    SELECT t.*, e.item AS exact_item, coalesce(e.item, c.item) AS item, coalesce(strict_time, other_time) AS inventory_time,
           coalesce(strict_number, other_number) AS quantity
    FROM typed t LEFT JOIN (SELECT DISTINCT item FROM item_catalog) e ON e.item = t.written LEFT JOIN codes c ON c.plain = lower(trim(t.written, ' '))
)
SELECT msg_id, replace(payload_date, '/', '') AS date, CAST(hour(inventory_time) AS INTEGER) AS hour, inventory_time, quantity, item
FROM found
WHERE item IS NOT NULL AND inventory_time IS NOT NULL AND quantity IS NOT NULL
  AND (exact_item IS NULL OR strict_time IS NULL OR strict_number IS NULL)
