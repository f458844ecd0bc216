-- The gene model with each line once.
SELECT DISTINCT * FROM parsed_features
