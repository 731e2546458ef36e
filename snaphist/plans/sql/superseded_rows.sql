-- Parsed archive rows of a repeated key except the first one (smallest row_no).
WITH r AS ({read_history_csv})
SELECT * EXCLUDE (parsed, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_id, started_at, latitude, longitude ORDER BY row_no) AS rn
  FROM r WHERE parsed)
WHERE rn > 1
