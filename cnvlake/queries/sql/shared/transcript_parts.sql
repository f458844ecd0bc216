-- Every exon and intron, numbered in the direction of transcription, with its transcript's coding span.
WITH exons AS (
    SELECT DISTINCT genome_version, transcript_id, strand, start_pos, end_pos
    FROM parsed_features WHERE feature = 'exon'
), parts AS (
    SELECT genome_version, transcript_id, strand, 'exon' AS kind, start_pos AS first_base, end_pos AS last_base
    FROM exons
    UNION ALL
    SELECT genome_version, transcript_id, strand, 'intron', end_pos + 1,
           lead(start_pos) OVER (PARTITION BY genome_version, transcript_id ORDER BY start_pos) - 1 AS last_base
    FROM exons QUALIFY last_base IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY genome_version, transcript_id, kind) AS total,
       row_number() OVER (PARTITION BY genome_version, transcript_id, kind
                          ORDER BY CASE strand WHEN '+' THEN first_base ELSE -first_base END) AS number
FROM parts
LEFT JOIN (SELECT genome_version, transcript_id, min(start_pos) AS cds_start, max(end_pos) AS cds_end
           FROM parsed_features WHERE feature = 'CDS' GROUP BY ALL) USING (genome_version, transcript_id)
