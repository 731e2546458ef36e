-- Archive rows with no end, whatever their start.
SELECT * FROM ({archive_history}) WHERE ended_at IS NULL
