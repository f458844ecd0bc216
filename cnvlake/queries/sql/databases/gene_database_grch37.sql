-- The GRCh37 gene database.
SELECT * EXCLUDE (genome_version, mane) FROM own_gene_rows WHERE genome_version = 'GRCh37'
