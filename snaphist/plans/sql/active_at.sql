-- Archive rows active at 2023-12-01 12:00:00 under the strict or the inclusive rule.
SELECT feed_id, started_at, latitude, longitude,
       coalesce(started_at < t AND (ended_at > t OR ended_at IS NULL), false) AS strict,
       coalesce(started_at <= t AND (t <= ended_at OR ended_at IS NULL), false) AS inclusive
FROM ({archive_history}), (SELECT TIMESTAMP '2023-12-01 12:00:00' AS t)
WHERE (started_at < t AND (ended_at > t OR ended_at IS NULL)) OR (started_at <= t AND (t <= ended_at OR ended_at IS NULL))
