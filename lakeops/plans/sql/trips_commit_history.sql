SELECT CAST(dense_rank() OVER (ORDER BY commit_time) - 1 AS BIGINT) AS version, commit_time, operation,
       rows_written, rejected
FROM (SELECT commit_time, operation, CAST(count(*) AS BIGINT) AS rows_written,
             CAST(count(*) FILTER (WHERE uuid IS NULL OR partitionpath IS NULL) AS BIGINT) AS rejected
      FROM trip_commits GROUP BY commit_time, operation)
