-- The exons and introns that the GRCh37 variants touch.
SELECT cnv_id, transcript_id, exon, intron FROM annotated_pairs WHERE genome_version = 'GRCh37' AND overlap_bp > 0
