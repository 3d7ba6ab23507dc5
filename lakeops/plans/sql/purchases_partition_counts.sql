SELECT strftime(itemPruchasedAtTime, '%Y-%m-%d-%H') AS hour_bucket, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT itemId) AS BIGINT) AS distinct_items
FROM purchases GROUP BY 1
