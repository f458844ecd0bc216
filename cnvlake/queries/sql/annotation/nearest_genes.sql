-- The closest gene on either side of each variant that touches none.
SELECT genome_version, cnv_id,
       min((v.start_pos - g.end_pos, gene_id)) FILTER (g.end_pos < v.start_pos)[2] AS left_gene_id,
       min(v.start_pos - g.end_pos) FILTER (g.end_pos < v.start_pos) AS left_distance,
       min((g.start_pos - v.end_pos, gene_id)) FILTER (g.start_pos > v.end_pos)[2] AS right_gene_id,
       min(g.start_pos - v.end_pos) FILTER (g.start_pos > v.end_pos) AS right_distance
FROM distinct_variants v
LEFT JOIN (SELECT * FROM parsed_features WHERE feature = 'gene') g USING (genome_version, chrom)
GROUP BY genome_version, cnv_id
HAVING count(*) FILTER (g.start_pos <= v.end_pos AND v.start_pos <= g.end_pos) = 0
