-- The gene database collapsed to one line per variant.
SELECT cnv_id, count(DISTINCT transcript_id) AS n_transcripts, count(DISTINCT gene_id) AS n_genes,
       list_sort(list_distinct(flatten(list(coalesce(consequence, []))))) AS consequences,
       max(gnomad_max_af) AS gnomad_max_af,
       coalesce(list_sort(list(DISTINCT gene_id) FILTER (hit)), []) AS exonic_genes,
       count(DISTINCT gene_id) FILTER (hit AND transcript_overlap = 1) AS n_whole_genes,
       min(loeuf) FILTER (hit) AS min_loeuf,
       first(gene_id ORDER BY loeuf, gene_id) FILTER (hit AND loeuf IS NOT NULL) AS most_constrained_gene
FROM (SELECT *, gene_id IS NOT NULL AND canonical AND exon_overlap > 0 AS hit FROM typed_effects)
GROUP BY cnv_id
