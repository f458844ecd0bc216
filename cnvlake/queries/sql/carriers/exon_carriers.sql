-- The samples with a deletion or duplication over each exon of the canonical transcripts.
WITH exons AS (
    SELECT * FROM parsed_features
    SEMI JOIN (SELECT * FROM parsed_features WHERE feature = 'transcript' AND canonical)
      USING (genome_version, transcript_id)
    WHERE feature = 'exon'
), counts AS (
    SELECT e.genome_version, e.chrom, e.start_pos, e.end_pos,
           count(DISTINCT sample_id) FILTER (v.cnv_type = 'DEL') AS del_samples,
           count(DISTINCT sample_id) FILTER (v.cnv_type = 'DUP') AS dup_samples
    FROM exons e
    LEFT JOIN distinct_variants v ON e.genome_version = v.genome_version AND e.chrom = v.chrom
                                 AND e.start_pos <= v.end_pos AND v.start_pos <= e.end_pos
    LEFT JOIN valid_calls c ON c.genome_version = v.genome_version AND c.cnv_id = v.cnv_id
    GROUP BY ALL
)
SELECT genome_version, transcript_id, gene_id, start_pos, end_pos, del_samples, dup_samples
FROM exons JOIN counts USING (genome_version, chrom, start_pos, end_pos)
