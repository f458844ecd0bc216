-- Carriers of every gene in each stratum.
SELECT *, 1000 * carriers / nullif(n_samples, 0) AS per_thousand
FROM (SELECT transcript, gene_id, cnv_type, filtered, loeuf,
             count(sample_id) FILTER (
                 NOT filtered OR two_algorithm_overlap >= 0.5 AND problematic_regions_overlap < 0.5) AS carriers,
             (SELECT count(DISTINCT sample_id) FROM sample_gene_carriers) AS n_samples
      FROM gene_strata LEFT JOIN sample_gene_carriers USING (gene_id, cnv_type)
      GROUP BY transcript, gene_id, cnv_type, filtered, loeuf)
