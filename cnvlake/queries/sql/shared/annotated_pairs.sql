-- Variant-transcript pairs with exon and intron numbers and positional consequences.
WITH touched AS (
    SELECT genome_version, cnv_id, transcript_id, kind,
           concat_ws('-', min(number), nullif(max(number), min(number))) || '/' || min(total) AS numbers,
           bool_or(greatest(start_pos, first_base) <= cds_end AND least(end_pos, last_base) >= cds_start) AS coding,
           bool_or(greatest(start_pos, first_base) < cds_start) AS below,
           bool_or(least(end_pos, last_base) > cds_end) AS above,
           bool_or(cds_start IS NULL) AS non_coding
    FROM transcript_pairs JOIN transcript_parts USING (genome_version, transcript_id)
    WHERE start_pos <= last_base AND first_base <= end_pos
    GROUP BY ALL
)
SELECT p.*, e.numbers AS exon, i.numbers AS intron, CASE
    WHEN transcript_id IS NULL THEN ['intergenic_variant']
    WHEN end_pos < transcript_start THEN [CASE strand WHEN '+' THEN 'up' ELSE 'down' END || 'stream_gene_variant']
    WHEN start_pos > transcript_stop THEN [CASE strand WHEN '+' THEN 'down' ELSE 'up' END || 'stream_gene_variant']
    WHEN overlap_bp = transcript_stop - transcript_start + 1
        THEN [CASE cnv_type WHEN 'DEL' THEN 'transcript_ablation' ELSE 'transcript_amplification' END]
    ELSE list_filter([
        CASE WHEN exon IS NOT NULL AND cnv_type = 'DEL' THEN 'feature_truncation' END,
        CASE WHEN exon IS NOT NULL AND cnv_type = 'DUP' AND overlap_bp = length THEN 'feature_elongation' END,
        CASE WHEN e.coding THEN 'coding_sequence_variant' END,
        CASE WHEN CASE strand WHEN '+' THEN e.below ELSE e.above END THEN '5_prime_UTR_variant' END,
        CASE WHEN CASE strand WHEN '+' THEN e.above ELSE e.below END THEN '3_prime_UTR_variant' END,
        CASE WHEN e.non_coding THEN 'non_coding_transcript_exon_variant' END,
        CASE WHEN intron IS NOT NULL THEN 'intron_variant' END
    ], lambda term: term IS NOT NULL) END AS consequence
FROM transcript_pairs p
LEFT JOIN (SELECT * FROM touched WHERE kind = 'exon') e USING (genome_version, cnv_id, transcript_id)
LEFT JOIN (SELECT * FROM touched WHERE kind = 'intron') i USING (genome_version, cnv_id, transcript_id)
