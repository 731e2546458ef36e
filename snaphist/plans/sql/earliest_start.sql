-- Earliest report time per feed.
SELECT feed_id, min(started_at) AS value FROM ({archive_history}) WHERE started_at IS NOT NULL GROUP BY feed_id
