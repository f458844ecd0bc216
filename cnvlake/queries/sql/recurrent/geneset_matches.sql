-- How much of each GRCh38 gene set every variant hits.
WITH sets AS (
    SELECT rcnv_id, list_distinct(list_transform(string_split(geneset_grch38, ','), lambda g: trim(g, ' '))) AS genes
    FROM recurrent_genesets
), hits AS (
    SELECT cnv_id, list(DISTINCT gene_id) AS hit FROM typed_effects
    WHERE canonical AND exon_overlap > 0 AND gene_id IN (SELECT unnest(genes) FROM sets) GROUP BY cnv_id
)
SELECT cnv_id, rcnv_id, len(list_intersect(genes, hit)) AS matched_genes, len(genes) AS total_genes,
       len(hit) AS catalog_genes, list_sort(list_filter(genes, lambda g: NOT list_contains(hit, g))) AS missing_genes,
       list_has_all(hit, genes) AND row_number() OVER (
           PARTITION BY cnv_id, list_has_all(hit, genes) ORDER BY len(genes) DESC, rcnv_id) = 1 AS is_best
FROM hits JOIN sets ON list_has_any(genes, hit)
