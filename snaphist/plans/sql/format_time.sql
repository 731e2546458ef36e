-- Report times as seconds text, date text and ISO 8601 with the -04:00 offset.
SELECT feed_id, started_at, latitude, longitude,
       strftime(started_at, '%Y-%m-%d %H:%M:%S') AS secs, strftime(started_at, '%Y-%m-%d') AS day,
       strftime(started_at, '%Y-%m-%dT%H:%M:%S') || '-04:00' AS iso
FROM ({archive_history})
