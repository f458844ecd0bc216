-- Multi-gene sets that several samples hit through unflagged variants.
SELECT cnv_type, geneset, count(DISTINCT sample_id) AS n_samples, count(DISTINCT cnv_id) AS n_variants,
       max(start_pos) AS core_start, min(end_pos) AS core_end
FROM flagged_calls
JOIN (SELECT cnv_id, string_agg(DISTINCT gene_id, ',' ORDER BY gene_id) AS geneset FROM typed_effects
      WHERE canonical AND biotype = 'protein_coding' AND exon_overlap > 0
      GROUP BY cnv_id HAVING count(DISTINCT gene_id) >= 2) USING (cnv_id)
WHERE sample_id IS NOT NULL AND rcnv_id IS NULL
GROUP BY ALL HAVING n_samples >= 2
