WITH a AS (
    SELECT uuid, partitionpath, ts, rider, driver, fare, begin_lon, begin_lat, end_lon, end_lat, commit_time AS _commit_time
    FROM (SELECT *, row_number() OVER (PARTITION BY uuid, partitionpath
                                       ORDER BY commit_time DESC, ts DESC NULLS LAST, write_id DESC) AS rn
          FROM trip_commits WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL AND (commit_time <= '20250308000000'))
    WHERE rn = 1 AND operation <> 'delete'
), b AS (
    SELECT uuid, partitionpath, ts, rider, driver, fare, begin_lon, begin_lat, end_lon, end_lat, commit_time AS _commit_time
    FROM (SELECT *, row_number() OVER (PARTITION BY uuid, partitionpath
                                       ORDER BY commit_time DESC, ts DESC NULLS LAST, write_id DESC) AS rn
          FROM trip_commits WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL AND (commit_time <= '20250322000000'))
    WHERE rn = 1 AND operation <> 'delete'
)
SELECT coalesce(a.uuid, b.uuid) AS uuid, coalesce(a.partitionpath, b.partitionpath) AS partitionpath,
       CASE WHEN a.uuid IS NULL THEN 'insert' WHEN b.uuid IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.fare AS fare_before, b.fare AS fare_after, a._commit_time AS commit_before, b._commit_time AS commit_after
FROM a FULL OUTER JOIN b ON a.uuid = b.uuid AND a.partitionpath = b.partitionpath
WHERE a._commit_time IS DISTINCT FROM b._commit_time
