WITH p AS (SELECT batch_no, coalesce(strftime(itemPruchasedAtTime, '%Y-%m-%d-%H'), '') AS part FROM purchases),
f AS (SELECT part, min(batch_no) AS first_batch FROM p GROUP BY part)
SELECT batch_no, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT p.part) AS BIGINT) AS hour_partitions,
       CAST(count(*) FILTER (WHERE batch_no > first_batch) AS BIGINT) AS rows_in_written_hours,
       CAST(count(DISTINCT p.part) FILTER (WHERE batch_no > first_batch) AS BIGINT) AS written_hours_touched
FROM p JOIN f USING (part) GROUP BY batch_no
