-- Each GRCh38 call of a named sample with the gene rows in which its variant touches an exon.
SELECT * FROM measured_calls JOIN typed_effects USING (cnv_id)
WHERE genome_version = 'GRCh38' AND sample_id IS NOT NULL AND gene_id IS NOT NULL AND exon_overlap > 0
