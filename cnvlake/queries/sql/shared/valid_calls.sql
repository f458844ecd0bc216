-- The calls that break no input rule.
SELECT * EXCLUDE (reasons) FROM checked_calls WHERE len(reasons) = 0
