-- Six-hourly ticks paired with the conflict rows open at them (inclusive bounds).
WITH f AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY started_at NULLS LAST, section NULLS LAST,
                                                                   latitude NULLS LAST, longitude NULLS LAST) AS id
           FROM ({archive_history}) WHERE contains(status, 'conflictos')),
     g AS (SELECT feed_id, unnest(generate_series(CAST(CAST(min(started_at) AS DATE) AS TIMESTAMP),
                                                  TIMESTAMP '2024-01-01 00:00:00', INTERVAL 6 HOUR)) AS t
           FROM f WHERE started_at IS NOT NULL GROUP BY feed_id)
SELECT g.feed_id, g.t, f.id
FROM g JOIN f ON f.feed_id = g.feed_id AND f.started_at <= g.t AND (g.t <= f.ended_at OR f.ended_at IS NULL)
