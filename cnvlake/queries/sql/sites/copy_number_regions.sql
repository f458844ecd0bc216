-- Each cohort's overlapping calls fused into regions.
SELECT genome_version, cohort_tag, chrom, cnv_type, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
       count(*) AS n_calls, count(DISTINCT cnv_id) AS n_variants, count(DISTINCT sample_id) AS n_samples
FROM (SELECT *, count(*) FILTER (opens) OVER (
                    PARTITION BY genome_version, cohort_tag, chrom, cnv_type ORDER BY start_pos) AS run
      FROM (SELECT *, start_pos > max(end_pos) OVER (
                          PARTITION BY genome_version, cohort_tag, chrom, cnv_type ORDER BY start_pos
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
            FROM valid_calls))
GROUP BY genome_version, cohort_tag, chrom, cnv_type, run
