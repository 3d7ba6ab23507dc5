WITH won AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid, partitionpath, commit_time ORDER BY ts DESC NULLS LAST, write_id DESC) AS rn
                   FROM trip_commits WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL)
    WHERE rn = 1
),
spans AS (SELECT *, lead(commit_time) OVER (PARTITION BY uuid, partitionpath ORDER BY commit_time) AS valid_to FROM won)
SELECT uuid, partitionpath, commit_time AS valid_from, valid_to, ts, rider, driver, fare, begin_lon, begin_lat, end_lon, end_lat
FROM spans WHERE operation <> 'delete'
