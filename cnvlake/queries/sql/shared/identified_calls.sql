-- Every call with its variant id.
SELECT chrom || '_' || start_pos || '_' || end_pos || '_' || cnv_type AS cnv_id, *
FROM cnv_calls
