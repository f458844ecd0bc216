-- Gene rows for the GRCh38 variants that the outside annotator's report lacks.
SELECT * EXCLUDE (genome_version) FROM own_gene_rows
WHERE genome_version = 'GRCh38' AND cnv_id NOT IN (SELECT cnv_id FROM typed_effects)
