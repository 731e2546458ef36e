-- Parsed archive rows whose key occurs exactly once.
WITH r AS ({read_history_csv})
SELECT * EXCLUDE (parsed, n) FROM (
  SELECT *, count(*) OVER (PARTITION BY feed_id, started_at, latitude, longitude) AS n
  FROM r WHERE parsed)
WHERE n = 1
