-- How much of each nearby transcript the GRCh37 variants cover.
SELECT cnv_id, transcript_id, gene_id, biotype, canonical, overlap_bp, overlap_pc
FROM transcript_pairs WHERE genome_version = 'GRCh37'
