-- The consequence terms of the GRCh37 variants.
SELECT cnv_id, transcript_id, consequence FROM annotated_pairs WHERE genome_version = 'GRCh37'
