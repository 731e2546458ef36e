-- Conflict rows numbered per feed in canonical order.
SELECT feed_id, started_at, latitude, longitude,
       row_number() OVER (PARTITION BY feed_id ORDER BY started_at NULLS LAST, section NULLS LAST,
                                                     latitude NULLS LAST, longitude NULLS LAST) AS id
FROM ({archive_history}) WHERE contains(status, 'conflictos')
