-- Rare-variant carriers per gene in each LOEUF decile, relative to all scored genes.
SELECT cnv_type, decile, count(*) AS n_genes, max(loeuf) AS max_loeuf, sum(n)::BIGINT AS carriers,
       avg(n) / nullif(min(overall), 0) AS enrichment
FROM (SELECT cnv_type, loeuf, (10 * (rank - 1) // count(*) OVER (PARTITION BY cnv_type) + 1)::INT AS decile,
             coalesce(carriers, 0) AS n, avg(n) OVER (PARTITION BY cnv_type) AS overall
      FROM gene_strata LEFT JOIN rare_carrier_counts USING (gene_id, cnv_type)
      WHERE NOT filtered AND loeuf IS NOT NULL)
GROUP BY ALL
