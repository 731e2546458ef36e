-- Id and coordinates of every numbered conflict row.
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY started_at NULLS LAST, section NULLS LAST,
                                                     latitude NULLS LAST, longitude NULLS LAST) AS id,
       latitude, longitude
FROM ({archive_history}) WHERE contains(status, 'conflictos')
