-- All pairs of variants that overlap reciprocally by 70%, each variant with itself too.
SELECT genome_version, a.cnv_id, b.cnv_id AS similar_id
FROM distinct_variants a JOIN distinct_variants b USING (genome_version, chrom, cnv_type)
WHERE a.start_pos <= b.end_pos AND b.start_pos <= a.end_pos
  AND 10 * (least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) + 1) >= 7 * greatest(a.length, b.length)
