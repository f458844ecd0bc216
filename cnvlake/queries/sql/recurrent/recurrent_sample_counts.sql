-- The samples that carry each flag.
SELECT label AS rcnv_id, count(DISTINCT sample_id) AS num_samples
FROM recurrent_labels LEFT JOIN flagged_calls c ON c.rcnv_id = label
GROUP BY label
