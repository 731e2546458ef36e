-- Lower-cased 'code - label' for every status code.
SELECT code, lower(code || ' - ' || label) AS value FROM status_codes
