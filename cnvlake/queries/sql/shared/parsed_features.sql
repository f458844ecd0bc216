-- Gene model rows with their attributes as columns.
SELECT genome_version, seqname, 'chr' || seqname AS chrom, feature, start_pos, end_pos, strand,
       texts[list_position(names, 'gene_id')] AS gene_id,
       texts[list_position(names, 'transcript_id')] AS transcript_id,
       texts[list_position(names, 'gene_name')] AS gene_name,
       texts[list_position(names, 'transcript_biotype')] AS transcript_biotype,
       texts[list_position(names, 'transcript_source')] AS transcript_source,
       contains(' ' || attribute_text, ' tag "Ensembl_canonical"') AS canonical,
       contains(' ' || attribute_text, ' tag "MANE_Select"') AS mane_select
FROM (SELECT *, string_split(attribute_text, '"') AS parts, parts[2:-1:2] AS texts,
             list_transform(parts[1:-1:2], lambda part: trim(part, '; ')) AS names
      FROM gene_features)
