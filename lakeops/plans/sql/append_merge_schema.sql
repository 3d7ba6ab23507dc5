WITH rec AS (
    SELECT record_id, batch_no, record,
           CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record END AS o
    FROM inventory_batches
),
members AS (
    SELECT record_id, batch_no, record, o,
           json_extract(o, '$."' || list_filter(json_keys(o), lambda k: lower(k) = 'itemid')[1] || '"') AS v_id, json_extract(o, '$."' || list_filter(json_keys(o), lambda k: lower(k) = 'itemname')[1] || '"') AS v_name, json_extract(o, '$."' || list_filter(json_keys(o), lambda k: lower(k) = 'numbersold')[1] || '"') AS v_sold,
           CASE WHEN o IS NOT NULL THEN len(list_filter(json_keys(o), lambda k: lower(k) NOT IN ('itemid', 'itemname', 'numbersold'))) > 0 END AS has_unknown
    FROM rec
),
checked AS (
    SELECT *,
           coalesce(json_type(v_id), 'NULL') = 'NULL' AS id_absent,
           coalesce(json_type(v_id), 'NULL') = 'NULL' OR (json_type(v_id) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v_id, '$') AS BIGINT) IS NOT NULL) AS id_ok,
           coalesce(json_type(v_name), 'NULL') = 'NULL' OR json_type(v_name) = 'VARCHAR' AS name_ok,
           coalesce(json_type(v_sold), 'NULL') = 'NULL' OR (json_type(v_sold) IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(v_sold, '$') AS INTEGER) IS NOT NULL) AS sold_ok,
           CASE WHEN json_type(v_id) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v_id, '$') AS BIGINT) END AS ItemId,
           CASE WHEN json_type(v_name) = 'VARCHAR' THEN json_extract_string(v_name, '$') END AS ItemName,
           CASE WHEN json_type(v_sold) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v_sold, '$') AS INTEGER) END AS NumberSold
    FROM members
)
SELECT ItemId, ItemName, NumberSold, CAST(NULL AS BIGINT) AS Sold, CAST(NULL AS DOUBLE) AS Discount FROM stock_items
UNION ALL
SELECT ItemId, ItemName, NumberSold,
       CASE WHEN json_type(o, '$.Sold') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(o, '$.Sold') AS BIGINT) END,
       CASE WHEN json_type(o, '$.Discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(o, '$.Discount') AS DOUBLE) END
FROM checked WHERE o IS NOT NULL AND id_ok AND name_ok AND sold_ok
