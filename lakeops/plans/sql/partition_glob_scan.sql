WITH live AS (
    SELECT uuid, partitionpath, ts, rider, driver, fare, begin_lon, begin_lat, end_lon, end_lat, commit_time AS _commit_time
    FROM (SELECT *, row_number() OVER (PARTITION BY uuid, partitionpath
                                       ORDER BY commit_time DESC, ts DESC NULLS LAST, write_id DESC) AS rn
          FROM trip_commits WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL AND (TRUE))
    WHERE rn = 1 AND operation <> 'delete'
)
SELECT uuid, partitionpath, ts, rider, driver, fare, _commit_time FROM live
WHERE split_part(partitionpath, '/', 1) = 'north' AND len(string_split(partitionpath, '/')) = 3
