-- Noon ticks per feed from the first report's date, strictly before 2024-01-01.
SELECT feed_id, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY t) - 1 AS INT) AS idx, t
FROM (SELECT feed_id, unnest(generate_series(CAST(CAST(min(started_at) AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR,
                                             TIMESTAMP '2024-01-01 00:00:00', INTERVAL 1 DAY)) AS t
      FROM ({archive_history}) WHERE started_at IS NOT NULL GROUP BY feed_id)
WHERE t < TIMESTAMP '2024-01-01 00:00:00'
