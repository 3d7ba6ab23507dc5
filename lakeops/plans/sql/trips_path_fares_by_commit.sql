WITH won AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid, partitionpath, commit_time ORDER BY ts DESC NULLS LAST, write_id DESC) AS rn
                   FROM trip_commits WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL)
    WHERE rn = 1
),
spans AS (
    SELECT *, lead(commit_time) OVER w AS valid_to, lag(operation) OVER w AS former
    FROM won WINDOW w AS (PARTITION BY uuid, partitionpath ORDER BY commit_time)
),
touched AS (
    SELECT DISTINCT commit_time, partitionpath FROM spans WHERE operation <> 'delete' OR former <> 'delete'
)
SELECT t.commit_time, t.partitionpath, count(s.uuid) AS live_trips, sum(s.fare) AS fare_total
FROM touched t LEFT JOIN spans s ON s.partitionpath = t.partitionpath AND s.operation <> 'delete'
     AND s.commit_time <= t.commit_time AND (s.valid_to IS NULL OR s.valid_to > t.commit_time)
GROUP BY t.commit_time, t.partitionpath
