-- The bases of each distinct called interval in each class of regions that it meets.
SELECT c.*, r.region_label, sum(least(c.end_pos, r.end_pos) - greatest(c.start_pos, r.first_pos))::BIGINT AS bases
FROM (SELECT DISTINCT genome_version, chrom, start_pos, end_pos FROM cnv_calls WHERE start_pos <= end_pos) c
JOIN disjoint_regions r
  ON c.genome_version = r.genome_version AND c.chrom = r.chrom AND c.start_pos < r.end_pos AND r.first_pos < c.end_pos
GROUP BY ALL
