-- The call database of both builds, before recurrent flagging.
SELECT * EXCLUDE (valid) FROM measured_calls
