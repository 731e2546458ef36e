-- Exact-status class of every archive row.
SELECT feed_id, started_at, latitude, longitude,
       CASE WHEN status = 'e - no transitable por conflictos sociales' THEN 'conflicto' ELSE 'no_conflicto' END AS class
FROM ({archive_history})
