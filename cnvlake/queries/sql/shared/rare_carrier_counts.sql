-- The samples with a rare exon-touching variant, by gene and type.
SELECT gene_id, cnv_type, count(DISTINCT sample_id) AS carriers
FROM exonic_carriage WHERE gnomad_max_af < 0.01 GROUP BY ALL
