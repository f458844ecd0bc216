-- The recurrent flag of each GRCh37 variant that has one.
SELECT cnv_id, first(s.rcnv_id ORDER BY len(genes) DESC, s.rcnv_id) || '_' || lower(cnv_id[-3:]) AS rcnv_id
FROM (SELECT cnv_id, list(gene_id) AS hit FROM gene_database_grch37 WHERE canonical AND exon_overlap > 0 GROUP BY ALL)
JOIN (SELECT rcnv_id, list_distinct(list_transform(string_split(geneset_grch37, ','), lambda g: trim(g, ' '))) AS genes
      FROM recurrent_genesets) s ON list_has_all(hit, genes)
GROUP BY cnv_id
