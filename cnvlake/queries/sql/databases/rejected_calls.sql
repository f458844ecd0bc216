-- The quarantine of invalid calls.
SELECT * EXCLUDE (cnv_id) FROM checked_calls WHERE len(reasons) > 0
