-- Midnight of each report date.
SELECT feed_id, started_at, latitude, longitude, CAST(CAST(started_at AS DATE) AS TIMESTAMP) AS value
FROM ({archive_history})
