-- How many gene-set candidates of the effect report the GRCh38 gene model knows.
SELECT count(*) AS total_transcripts, count(transcript_id) AS matched, total_transcripts - matched AS not_matched
FROM variant_effects e
LEFT JOIN (SELECT DISTINCT transcript_id FROM parsed_features
           WHERE feature = 'transcript' AND genome_version = 'GRCh38') ON transcript_id = e.feature
WHERE canonical = 'YES' AND biotype = 'protein_coding' AND try_cast(overlap_pc AS DOUBLE) > 50
