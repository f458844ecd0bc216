-- Population catalog records as typed intervals, with the frequencies as spelled.
SELECT site_id, genome_version, CASE WHEN chrom LIKE 'chr%' THEN chrom ELSE 'chr' || chrom END AS chrom,
       pos + 1 AS start_pos, try_cast(texts[list_position(names, 'END')] AS BIGINT) AS end_pos,
       texts[list_position(names, 'SVTYPE')] AS sv_type,
       af[1] AS af_nfe, af[2] AS af_afr, af[3] AS af_amr, af[4] AS af_fin, af[5] AS af_sas, af[6] AS af_eas,
       af[7] AS af_asj, af[8] AS af_eur, list_max(af) AS max_af, spellings
FROM (SELECT *, list_transform(string_split(info, ';'), lambda entry: split_part(entry, '=', 1)) AS names,
             list_transform(string_split(info, ';'), lambda entry: split_part(entry, '=', 2)) AS texts,
             list_transform(CASE genome_version
                 WHEN 'GRCh38' THEN ['AF_nfe', 'AF_afr', 'AF_amr', 'AF_fin', 'AF_sas', 'AF_eas', 'AF_asj', NULL]
                 ELSE [NULL, 'AFR_AF', 'AMR_AF', NULL, NULL, 'EAS_AF', NULL, 'EUR_AF'] END,
                 lambda name: texts[list_position(names, name)]) AS spellings,
             list_transform(spellings, lambda spelling: try_cast(spelling AS DOUBLE)) AS af
      FROM population_svs)
