-- The imported archive (see archive_history).
SELECT * FROM ({archive_history})
