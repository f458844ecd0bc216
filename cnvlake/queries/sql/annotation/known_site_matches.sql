-- Variants and population sites of one type that overlap reciprocally by 70%.
SELECT v.genome_version, cnv_id, site_id,
       least(v.end_pos, s.end_pos) - greatest(v.start_pos, s.start_pos) + 1 AS overlap_bp,
       overlap_bp / greatest(length, s.end_pos - s.start_pos + 1) AS reciprocal_overlap, max_af AS site_max_af
FROM distinct_variants v
JOIN population_sites s ON v.genome_version = s.genome_version AND v.chrom = s.chrom AND cnv_type = sv_type
                       AND v.start_pos <= s.end_pos AND s.start_pos <= v.end_pos
WHERE 10 * overlap_bp >= 7 * length AND 10 * overlap_bp >= 7 * (s.end_pos - s.start_pos + 1)
