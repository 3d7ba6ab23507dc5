WITH acc AS (SELECT * FROM trip_commits WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL),
won AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid, partitionpath
                                                ORDER BY commit_time DESC, ts DESC NULLS LAST, write_id DESC) AS rn
                   FROM acc) WHERE rn = 1
),
per_key AS (SELECT partitionpath, count(*) FILTER (WHERE operation <> 'delete') AS live_records,
                   count(*) FILTER (WHERE operation = 'delete') AS deleted_records FROM won GROUP BY partitionpath),
per_row AS (SELECT partitionpath, count(*) AS log_rows FROM acc GROUP BY partitionpath)
SELECT r.partitionpath, CAST(r.log_rows AS BIGINT) AS log_rows, CAST(k.live_records AS BIGINT) AS live_records,
       CAST(k.deleted_records AS BIGINT) AS deleted_records, CAST(r.log_rows - k.live_records AS BIGINT) AS superseded_rows
FROM per_row r JOIN per_key k USING (partitionpath)
