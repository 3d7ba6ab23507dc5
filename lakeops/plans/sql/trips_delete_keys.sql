WITH live AS (
    SELECT uuid, partitionpath, ts, rider, driver, fare, begin_lon, begin_lat, end_lon, end_lat, commit_time AS _commit_time
    FROM (SELECT *, row_number() OVER (PARTITION BY uuid, partitionpath
                                       ORDER BY commit_time DESC, ts DESC NULLS LAST, write_id DESC) AS rn
          FROM trip_commits WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL AND (commit_time = (SELECT min(commit_time) FROM trip_commits)))
    WHERE rn = 1 AND operation <> 'delete'
)
SELECT * FROM live l
WHERE NOT EXISTS (SELECT 1 FROM trip_commits d WHERE d.operation = 'delete'
                  AND d.uuid = l.uuid AND d.partitionpath = l.partitionpath)
