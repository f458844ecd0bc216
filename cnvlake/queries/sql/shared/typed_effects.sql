-- The outside annotator's report with real types and LOEUF scores.
SELECT regexp_replace(variant_location, '[:|-]', '_', 'g') || '_' || upper(e.allele[:3]) AS cnv_id, variant_location,
       upper(e.allele[:3]) AS allele, gene AS gene_id, feature AS transcript_id,
       string_split(e.consequence, ',') AS consequence, biotype,
       CASE WHEN feature IS NOT NULL THEN coalesce(e.canonical LIKE '%YES%', false) END AS canonical,
       mane, exon, intron,
       CASE WHEN exon IS NOT NULL
            THEN (regexp_extract(exon, '(\d+)/', 1)::INT - regexp_extract(exon, '\d+')::INT + 1)
                 / split_part(exon, '/', 2)::INT
            WHEN overlap_pc LIKE '%100%' THEN 1 END AS exon_overlap,
       try_cast(overlap_pc AS DOUBLE) / 100 AS transcript_overlap,
       coalesce(list_max(list_transform(
           string_split(concat_ws(',', gnomad_af_nfe, gnomad_af_afr, gnomad_af_amr, gnomad_af_fin, gnomad_af_sas,
                                  gnomad_af_eas, gnomad_af_asj), ','),
           lambda item: try_cast(item AS DOUBLE))), 0) AS gnomad_max_af,
       loeuf
FROM (SELECT nullif(COLUMNS(*), '-') AS '\0' FROM variant_effects) e
LEFT JOIN constraint_scores ON transcript = feature
