-- The distinct intervals of all calls, unchecked.
SELECT DISTINCT genome_version, chrom, start_pos, end_pos, cnv_type, '.' AS strand FROM cnv_calls
