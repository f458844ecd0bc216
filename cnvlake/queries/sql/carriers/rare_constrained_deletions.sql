-- Well-supported rare deletions of exons of constrained genes.
SELECT sample_id, cnv_id, transcript_id, gene_id, gene_name, exon_overlap, loeuf, gnomad_max_af,
       max(two_algorithm_overlap) AS two_algorithm_overlap, rcnv_id
FROM flagged_calls c JOIN gene_database USING (cnv_id)
WHERE sample_id IS NOT NULL AND cnv_type = 'DEL' AND c.two_algorithm_overlap >= 0.5
  AND problematic_regions_overlap < 0.5 AND canonical AND exon_overlap > 0 AND loeuf < 0.6 AND gnomad_max_af < 0.01
GROUP BY ALL
