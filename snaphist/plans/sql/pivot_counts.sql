-- Daily noon counts per feed as one column per class.
WITH h AS (SELECT * FROM ({archive_history})),
     g AS (SELECT * FROM (SELECT feed_id, unnest(generate_series(CAST(CAST(min(started_at) AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR,
                                             TIMESTAMP '2024-01-01 00:00:00', INTERVAL 1 DAY)) AS t
                          FROM h WHERE started_at IS NOT NULL GROUP BY feed_id)
           WHERE t < TIMESTAMP '2024-01-01 00:00:00')
SELECT g.feed_id, CAST(g.t AS DATE) AS fecha,
       count(h.feed_id) FILTER (WHERE h.status = 'e - no transitable por conflictos sociales') AS conflicto,
       count(h.feed_id) FILTER (WHERE h.status IS DISTINCT FROM 'e - no transitable por conflictos sociales') AS no_conflicto
FROM g LEFT JOIN h ON h.feed_id = g.feed_id AND h.started_at < g.t AND (h.ended_at > g.t OR h.ended_at IS NULL)
GROUP BY g.feed_id, g.t
