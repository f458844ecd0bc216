-- The GRCh38 variants whose flag changes when the candidate loci join the catalog.
WITH sets AS (
    SELECT rcnv_id, list_distinct(list_transform(string_split(geneset_grch38, ','), lambda g: trim(g, ' '))) AS genes
    FROM (SELECT rcnv_id, geneset_grch38 FROM locus_genesets
          UNION
          SELECT rcnv_id, geneset_grch38 FROM recurrent_genesets ANTI JOIN locus_genesets USING (rcnv_id))
), new_flags AS (
    SELECT cnv_id, first(rcnv_id ORDER BY len(genes) DESC, rcnv_id) || '_' || lower(cnv_id[-3:]) AS new_rcnv_id
    FROM (SELECT cnv_id, list(gene_id) AS hit FROM typed_effects WHERE canonical AND exon_overlap > 0 GROUP BY ALL)
    JOIN sets ON list_has_all(hit, genes)
    GROUP BY cnv_id
)
SELECT cnv_id, rcnv_id AS old_rcnv_id, new_rcnv_id, count(*) AS call_rows, count(DISTINCT sample_id) AS n_samples
FROM flagged_calls LEFT JOIN new_flags USING (cnv_id)
WHERE rcnv_id IS DISTINCT FROM new_rcnv_id
GROUP BY ALL
