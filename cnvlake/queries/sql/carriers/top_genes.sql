-- The 20 genes with the most carriers of rare variants, per cohort and type.
SELECT cohort_tag, cnv_type,
       row_number() OVER (PARTITION BY cohort_tag, cnv_type ORDER BY carriers DESC, gene_id)::INT AS gene_rank,
       gene_id, carriers, n_variants
FROM (SELECT cohort_tag, cnv_type, gene_id, count(DISTINCT sample_id) AS carriers, count(DISTINCT cnv_id) AS n_variants
      FROM exonic_carriage WHERE canonical AND gnomad_max_af < 0.01 GROUP BY ALL)
QUALIFY gene_rank <= 20
