-- Every call with the input rules that it breaks.
SELECT *, list_filter([
    CASE WHEN sample_id IS NULL THEN 'missing_sample' END,
    CASE WHEN chrom IS NULL OR NOT regexp_full_match(chrom, 'chr([1-9]|1[0-9]|2[0-2]|X|Y)') THEN 'bad_chrom' END,
    CASE WHEN cnv_type IS NULL OR cnv_type NOT IN ('DEL', 'DUP') THEN 'bad_type' END,
    CASE WHEN start_pos IS NULL OR end_pos IS NULL THEN 'missing_position'
         WHEN start_pos < 1 OR start_pos > end_pos THEN 'bad_range' END
], lambda reason: reason IS NOT NULL) AS reasons
FROM identified_calls
