-- Archive rows whose status contains 'conflictos' (case-sensitive).
SELECT * FROM ({archive_history}) WHERE contains(status, 'conflictos')
