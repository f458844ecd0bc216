-- Volume, median length and passing share, with subtotals.
SELECT (3 - grouping(cohort_tag) - grouping(cnv_type))::INT AS detail, genome_version, cohort_tag, cnv_type,
       count(*) AS n_calls, count(DISTINCT sample_id) AS n_samples, count(DISTINCT cnv_id) AS n_variants,
       median(end_pos - start_pos + 1) AS median_length,
       count(*) FILTER (two_algorithm_overlap >= 0.5 AND problematic_regions_overlap < 0.5) / count(*) AS passing_share
FROM measured_calls WHERE valid
GROUP BY genome_version, ROLLUP (cohort_tag, cnv_type)
