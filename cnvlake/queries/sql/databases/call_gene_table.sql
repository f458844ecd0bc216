-- Every GRCh38 call with the gene rows of its variant.
SELECT * FROM call_database LEFT JOIN gene_database USING (cnv_id) WHERE genome_version = 'GRCh38'
