-- Archive rows strictly active at 2023-12-01 12:00:00 per feed and class.
SELECT feed_id, CASE WHEN status = 'e - no transitable por conflictos sociales' THEN 'conflicto' ELSE 'no_conflicto' END AS class,
       count(*) AS n
FROM ({archive_history})
WHERE started_at < TIMESTAMP '2023-12-01 12:00:00' AND (ended_at > TIMESTAMP '2023-12-01 12:00:00' OR ended_at IS NULL)
GROUP BY ALL
