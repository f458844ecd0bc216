-- Every enrolled GRCh38 sample's burden by type.
WITH items AS (
    SELECT sample_id, cnv_type, 1 AS variants, greatest(end_pos - first_new + 1, 0) AS bases
    FROM sample_pieces WHERE genome_version = 'GRCh38'
    UNION ALL BY NAME
    SELECT sample_id, cnv_type, gene_id, 1 / min(loeuf) FILTER (loeuf > 0) AS inverse
    FROM exonic_carriage WHERE valid AND canonical GROUP BY ALL
)
SELECT sample_id, cohort_tag,
       count(variants) FILTER (cnv_type = 'DEL') AS del_variants,
       count(variants) FILTER (cnv_type = 'DUP') AS dup_variants,
       coalesce(sum(bases) FILTER (cnv_type = 'DEL'), 0)::BIGINT AS del_bases,
       coalesce(sum(bases) FILTER (cnv_type = 'DUP'), 0)::BIGINT AS dup_bases,
       count(gene_id) FILTER (cnv_type = 'DEL') AS del_genes,
       count(gene_id) FILTER (cnv_type = 'DUP') AS dup_genes,
       coalesce(sum(inverse) FILTER (cnv_type = 'DEL'), 0) AS del_inverse_loeuf,
       coalesce(sum(inverse) FILTER (cnv_type = 'DUP'), 0) AS dup_inverse_loeuf
FROM cohort_samples LEFT JOIN items USING (sample_id)
WHERE genome_version = 'GRCh38'
GROUP BY ALL
