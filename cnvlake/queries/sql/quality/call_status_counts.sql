-- The calls of each cohort by whether analyses may use them, or else why not.
WITH RECURSIVE standings AS (
    SELECT c.*, count(two_algorithm_overlap) OVER (PARTITION BY c.genome_version, c.cohort_tag) > 0 AS is_measured,
           CASE WHEN NOT valid THEN 'invalid' WHEN s.sample_id IS NULL THEN 'unregistered'
                WHEN withdrawn_at IS NOT NULL THEN 'withdrawn'
                WHEN batch_id < max(batch_id) OVER (PARTITION BY c.genome_version, c.sample_id) THEN 'superseded'
           END AS standing
    FROM measured_calls c
    LEFT JOIN cohort_samples s ON s.sample_id = c.sample_id AND s.genome_version = c.genome_version
), passes AS (
    SELECT cohort_tag, sample_id, count(DISTINCT cnv_id) AS n_variants, false AS dropped, true AS goes_on
    FROM standings WHERE standing IS NULL GROUP BY ALL
    UNION ALL
    SELECT cohort_tag, sample_id, n_variants, is_high, bool_or(is_high) OVER (PARTITION BY cohort_tag)
    FROM (SELECT *, count(*) OVER cohort AS n, sum(n_variants) OVER cohort AS total,
                 sum(n_variants * n_variants) OVER cohort AS squares, n * n_variants - total AS excess,
                 excess > 0 AND excess * excess > 9 * (n * squares - total * total) AS is_high
          FROM passes WHERE goes_on AND NOT dropped
          WINDOW cohort AS (PARTITION BY cohort_tag))
)
SELECT genome_version, cohort_tag,
       CASE WHEN standing IS NOT NULL THEN standing WHEN dropped THEN 'noisy_sample'
            WHEN problematic_regions_overlap >= 0.5 THEN 'problematic'
            WHEN is_measured AND (two_algorithm_overlap IS NULL OR two_algorithm_overlap < 0.5) THEN 'low_quality'
            ELSE 'kept' END AS status,
       count(*) AS call_rows, count(DISTINCT sample_id) AS n_samples, count(DISTINCT cnv_id) AS n_variants
FROM standings LEFT JOIN (SELECT cohort_tag, sample_id, dropped FROM passes WHERE dropped) USING (cohort_tag, sample_id)
GROUP BY ALL
