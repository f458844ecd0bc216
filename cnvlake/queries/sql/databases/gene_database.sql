-- The GRCh38 gene database.
SELECT e.*, gene_name, transcript_start, transcript_stop, exon_count, transcript_problematic_regions_overlap
FROM typed_effects e
LEFT JOIN (SELECT * FROM transcript_details WHERE genome_version = 'GRCh38') USING (transcript_id)
