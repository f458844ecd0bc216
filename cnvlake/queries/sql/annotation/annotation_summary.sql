-- The outside annotator's variants and rows by consequence, biotype and chromosome.
SELECT topic, value, allele AS cnv_type, count(DISTINCT cnv_id) AS n_variants, count(*) AS n_rows
FROM (SELECT cnv_id, allele, 'consequence' AS topic, unnest(consequence) AS value FROM typed_effects
      UNION ALL SELECT cnv_id, allele, 'biotype', biotype FROM typed_effects WHERE biotype IS NOT NULL
      UNION ALL SELECT cnv_id, allele, 'chromosome', split_part(variant_location, ':', 1) FROM typed_effects)
GROUP BY ALL
