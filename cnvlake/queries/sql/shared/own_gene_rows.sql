-- Gene database rows for the variants of both builds, by the built-in annotator.
SELECT genome_version, cnv_id, chrom || ':' || start_pos || '-' || end_pos AS variant_location, cnv_type AS allele,
       p.gene_id, transcript_id, CASE WHEN len(consequence) > 0 THEN consequence END AS consequence, biotype,
       p.canonical, CASE WHEN p.mane_select THEN 'MANE_Select' END AS mane, exon, intron,
       coalesce((regexp_extract(exon, '(\d+)/', 1)::INT - regexp_extract(exon, '\d+')::INT + 1)
                / split_part(exon, '/', 2)::INT,
                CASE WHEN overlap_pc = 100 THEN 1 END) AS exon_overlap,
       overlap_pc / 100 AS transcript_overlap, coalesce(highest, 0) AS gnomad_max_af, loeuf, gene_name,
       t.transcript_start, t.transcript_stop, exon_count, transcript_problematic_regions_overlap
FROM annotated_pairs p
LEFT JOIN (SELECT genome_version, cnv_id, max(site_max_af) AS highest FROM known_site_matches GROUP BY ALL)
  USING (genome_version, cnv_id)
LEFT JOIN transcript_details t USING (genome_version, transcript_id)
LEFT JOIN constraint_scores ON transcript = transcript_id
