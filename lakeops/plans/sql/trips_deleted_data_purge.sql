WITH ok AS (SELECT * FROM trip_commits WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL),
won AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uuid, partitionpath, commit_time ORDER BY ts DESC NULLS LAST, write_id DESC) AS rn FROM ok)
    WHERE rn = 1
),
spans AS (SELECT *, lead(commit_time) OVER w AS valid_to, last_value(operation) OVER w = 'delete' AS gone
          FROM won WINDOW w AS (PARTITION BY uuid, partitionpath ORDER BY commit_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
commits AS (SELECT DISTINCT commit_time FROM trip_commits),
images AS (
    SELECT commit_time, count(*) AS n FROM ok
    WHERE operation <> 'delete' AND (uuid, partitionpath) IN (SELECT (uuid, partitionpath) FROM spans WHERE gone)
    GROUP BY commit_time
)
SELECT c.commit_time, count(s.uuid) AS records_before, count(s.uuid) FILTER (s.gone) AS records_purged,
       sum(s.fare) FILTER (NOT s.gone) AS fare_total, coalesce(any_value(i.n), 0) AS log_rows_purged
FROM commits c
LEFT JOIN spans s ON s.operation <> 'delete' AND s.commit_time <= c.commit_time AND (s.valid_to IS NULL OR s.valid_to > c.commit_time)
LEFT JOIN images i ON i.commit_time = c.commit_time
GROUP BY c.commit_time
