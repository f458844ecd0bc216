-- Raw track lines as labelled intervals.
SELECT chrom, try_cast(first_text AS BIGINT) AS start_pos, try_cast(last_text AS BIGINT) AS end_pos,
       region_label, genome_version
FROM (SELECT genome_version, (track = 'gaps')::INT AS shift, string_split(raw_line, chr(9)) AS fields,
             fields[1 + shift] AS chrom, fields[2 + shift] AS first_text, fields[3 + shift] AS last_text,
             CASE WHEN track = 'segmental_dups' THEN 'segmentaldup'
                  WHEN track = 'exclusions' THEN 'exclusion'
                  WHEN track = 'bands' AND raw_line LIKE '%acen%' THEN 'centromere'
                  WHEN track = 'gaps' AND raw_line LIKE '%telomere%' THEN 'telomere'
                  WHEN track IN ('MHC', 'PAR1', 'PAR2', 'XTR') THEN track END AS region_label
      FROM region_tracks WHERE raw_line NOT LIKE '#%')
WHERE region_label IS NOT NULL AND regexp_full_match(chrom, 'chr([1-9]|1[0-9]|2[0-2]|X|Y)')
  AND regexp_full_match(first_text, '[0-9]+') AND regexp_full_match(last_text, '[0-9]+') AND start_pos < end_pos
