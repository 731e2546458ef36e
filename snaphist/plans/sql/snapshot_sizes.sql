-- Records per landed poll; null when the body is not a JSON array.
SELECT poll_id, feed_id, polled_at,
       CASE WHEN try(json_valid(body)) AND json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS INT) END AS n_records
FROM polls
