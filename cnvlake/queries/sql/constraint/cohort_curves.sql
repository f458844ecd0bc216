-- The constraint curve of each GRCh38 cohort, per enrolled sample.
WITH enrolled AS (
    SELECT sample_id, cohort_tag FROM cohort_samples WHERE genome_version = 'GRCh38'
), counts AS (
    SELECT e.cohort_tag, gene_id, cnv_type, count(DISTINCT sample_id) AS everyone,
           count(DISTINCT sample_id) FILTER (two_algorithm_overlap >= 0.5 AND problematic_regions_overlap < 0.5) AS good
    FROM exonic_carriage JOIN enrolled e USING (sample_id) GROUP BY ALL
), genes AS (
    SELECT *, unnest((SELECT list(DISTINCT cohort_tag) FROM enrolled)) AS cohort_tag FROM gene_strata
)
SELECT cohort_tag, cnv_type, filtered, ((rank - 1) // 1000 + 1)::INT AS window_id, n_samples, avg(loeuf) AS mean_loeuf,
       avg(frequency) AS mean_freq, stddev_samp(frequency) / sqrt(count(*)) AS sd_freq,
       count(*) AS n_genes, count(*) FILTER (frequency = 0) AS n_zero_freq
FROM (SELECT *, 1000 * coalesce(CASE WHEN filtered THEN good ELSE everyone END, 0) / n_samples AS frequency
      FROM genes
      JOIN (SELECT cohort_tag, count(*) AS n_samples FROM enrolled GROUP BY ALL) USING (cohort_tag)
      LEFT JOIN counts USING (cohort_tag, gene_id, cnv_type))
GROUP BY ALL
