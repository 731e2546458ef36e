-- Coordinates printed with exactly five decimals, '' for missing.
SELECT feed_id, started_at, latitude, longitude,
       coalesce(printf('%.5f', latitude), '') AS lat_text, coalesce(printf('%.5f', longitude), '') AS lon_text
FROM ({archive_history})
