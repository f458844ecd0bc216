-- One exon-touching call per sample and gene.
SELECT sample_id, gene_id, cnv_type, cnv_id, transcript_id, exon_overlap, two_algorithm_overlap,
       problematic_regions_overlap
FROM exonic_carriage
QUALIFY row_number() OVER (PARTITION BY sample_id, gene_id
                           ORDER BY cnv_type, cnv_id, two_algorithm_overlap DESC NULLS LAST, transcript_id) = 1
