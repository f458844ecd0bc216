-- The GRCh38 variants that lose calls when withdrawn samples are removed.
SELECT cnv_id, calls_removed, calls_left, count(allele) FILTER (calls_left = 0) AS gene_rows_removed,
       count(allele) FILTER (calls_left > 0) AS gene_rows_left
FROM (SELECT cnv_id, count(withdrawn_at) AS calls_removed, count(*) - calls_removed AS calls_left
      FROM identified_calls c LEFT JOIN cohort_samples USING (sample_id)
      WHERE c.genome_version = 'GRCh38' AND cnv_id IS NOT NULL
      GROUP BY cnv_id HAVING calls_removed > 0)
LEFT JOIN typed_effects USING (cnv_id)
GROUP BY ALL
