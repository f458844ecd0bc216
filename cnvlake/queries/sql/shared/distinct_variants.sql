-- Each build's distinct valid variants.
SELECT DISTINCT genome_version, cnv_id, chrom, start_pos, end_pos, cnv_type, end_pos - start_pos + 1 AS length
FROM valid_calls
