-- The two flags that each catalog entry can give.
SELECT *, rcnv_id || '_' || lower(cnv_type) AS label
FROM (SELECT rcnv_id, locus_grch38, unnest(['DEL', 'DUP']) AS cnv_type FROM recurrent_genesets)
