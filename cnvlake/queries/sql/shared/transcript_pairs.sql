-- The variants of both builds, up to the size limit, with the transcripts within 5,000 bases.
SELECT v.*, t.transcript_id, t.gene_id, t.transcript_biotype AS biotype, t.canonical, t.mane_select, t.strand,
       t.start_pos AS transcript_start, t.end_pos AS transcript_stop,
       CASE WHEN t.start_pos IS NOT NULL
            THEN greatest(least(v.end_pos, t.end_pos) - greatest(v.start_pos, t.start_pos) + 1, 0) END AS overlap_bp,
       CASE WHEN overlap_bp > 0
            THEN ((100000 * overlap_bp) // (t.end_pos - t.start_pos + 1) + 5) // 10 / 100 END AS overlap_pc
FROM distinct_variants v
LEFT JOIN (SELECT * FROM distinct_features WHERE feature = 'transcript') t
  ON v.genome_version = t.genome_version AND v.chrom = t.chrom
 AND v.start_pos <= t.end_pos + 5000 AND v.end_pos >= t.start_pos - 5000
WHERE length <= 100000000
