-- The built-in annotator's text report on the GRCh37 variants.
SELECT cnv_id AS uploaded_variation, chrom || ':' || start_pos || '-' || end_pos AS variant_location,
       CASE cnv_type WHEN 'DEL' THEN 'deletion' ELSE 'duplication' END AS allele,
       coalesce(gene_id, '-') AS gene, coalesce(transcript_id, '-') AS feature,
       coalesce(nullif(array_to_string(consequence, ','), ''), '-') AS consequence,
       coalesce(biotype, '-') AS biotype, CASE WHEN canonical THEN 'YES' ELSE '-' END AS canonical,
       coalesce(exon, '-') AS exon, coalesce(intron, '-') AS intron,
       coalesce(printf('%.2f', overlap_pc), '-') AS overlap_pc,
       coalesce(afr, '-') AS gnomad_afr_af, coalesce(amr, '-') AS gnomad_amr_af,
       coalesce(eas, '-') AS gnomad_eas_af, coalesce(eur, '-') AS gnomad_eur_af
FROM annotated_pairs
LEFT JOIN (SELECT genome_version, cnv_id,
                  string_agg(spellings[2], ',' ORDER BY site_id) FILTER (af_afr IS NOT NULL) AS afr,
                  string_agg(spellings[3], ',' ORDER BY site_id) FILTER (af_amr IS NOT NULL) AS amr,
                  string_agg(spellings[6], ',' ORDER BY site_id) FILTER (af_eas IS NOT NULL) AS eas,
                  string_agg(spellings[8], ',' ORDER BY site_id) FILTER (af_eur IS NOT NULL) AS eur
           FROM known_site_matches JOIN population_sites USING (genome_version, site_id)
           GROUP BY ALL) USING (genome_version, cnv_id)
WHERE genome_version = 'GRCh37'
