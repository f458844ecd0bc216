-- The candidate loci that have a gene set in both builds.
SELECT * FROM candidate_loci
JOIN (SELECT rcnv_id,
             string_agg(DISTINCT gene_id, ',' ORDER BY gene_id) FILTER (genome_version = 'GRCh37') AS geneset_grch37,
             string_agg(DISTINCT gene_id, ',' ORDER BY gene_id) FILTER (genome_version = 'GRCh38') AS geneset_grch38
      FROM locus_genes WHERE kept GROUP BY rcnv_id HAVING count(DISTINCT genome_version) = 2) USING (rcnv_id)
