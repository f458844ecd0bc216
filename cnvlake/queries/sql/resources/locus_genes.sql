-- The canonical protein-coding transcripts that lie mostly inside each candidate locus.
SELECT *, problematic_overlap < 0.5 AS kept
FROM (SELECT l.*, transcript_id, gene_id,
             ((100000 * (least(l.end_pos, t.end_pos) - greatest(l.start_pos, t.start_pos) + 1))
              // (t.end_pos - t.start_pos + 1) + 5) // 10 / 100 AS overlap_pc,
             (SELECT coalesce(sum(greatest(least(t.end_pos, r.end_pos) - greatest(t.start_pos, r.first_pos), 0)), 0)
              FROM disjoint_regions r
              WHERE region_label = 'problematic_regions' AND r.genome_version = t.genome_version AND r.chrom = t.chrom
             ) / (t.end_pos - t.start_pos + 1) AS problematic_overlap
      FROM locus_intervals l JOIN distinct_features t USING (genome_version, seqname)
      WHERE feature = 'transcript' AND canonical AND transcript_biotype = 'protein_coding' AND overlap_pc > 50)
