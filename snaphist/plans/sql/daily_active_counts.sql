-- Rows strictly active at each daily noon tick per feed and class, zeros kept.
WITH h AS (SELECT *, CASE WHEN status = 'e - no transitable por conflictos sociales' THEN 'conflicto' ELSE 'no_conflicto' END AS class
           FROM ({archive_history})),
     g AS (SELECT * FROM (SELECT feed_id, unnest(generate_series(CAST(CAST(min(started_at) AS DATE) AS TIMESTAMP) + INTERVAL 12 HOUR,
                                             TIMESTAMP '2024-01-01 00:00:00', INTERVAL 1 DAY)) AS t
                          FROM h WHERE started_at IS NOT NULL GROUP BY feed_id)
           WHERE t < TIMESTAMP '2024-01-01 00:00:00'),
     c AS (SELECT unnest(['conflicto', 'no_conflicto']) AS class)
SELECT g.feed_id, g.t, c.class, count(h.feed_id) AS n
FROM g CROSS JOIN c
LEFT JOIN h ON h.feed_id = g.feed_id AND h.class = c.class AND h.started_at < g.t AND (h.ended_at > g.t OR h.ended_at IS NULL)
GROUP BY ALL
