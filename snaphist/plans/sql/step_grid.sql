-- Six-hourly ticks per feed from midnight of the first conflict report's date, up to and including 2024-01-01.
SELECT feed_id, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY t) - 1 AS INT) AS idx, t
FROM (SELECT feed_id, unnest(generate_series(CAST(CAST(min(started_at) AS DATE) AS TIMESTAMP),
                                             TIMESTAMP '2024-01-01 00:00:00', INTERVAL 6 HOUR)) AS t
      FROM ({archive_history}) WHERE started_at IS NOT NULL AND contains(status, 'conflictos') GROUP BY feed_id)
WHERE t <= TIMESTAMP '2024-01-01 00:00:00'
