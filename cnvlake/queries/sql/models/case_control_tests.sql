-- Fisher's exact test of every gene and type, with Benjamini-Hochberg adjustment.
WITH subjects AS (
    SELECT sample_id, affected FROM cohort_samples WHERE genome_version = 'GRCh38' AND affected IS NOT NULL
), counts AS (
    SELECT gene_id, cnv_type, count(DISTINCT sample_id) FILTER (affected) AS a,
           count(DISTINCT sample_id) FILTER (NOT affected) AS b,
           (SELECT count(*) FILTER (affected) FROM subjects) AS cases,
           (SELECT count(*) FILTER (NOT affected) FROM subjects) AS controls
    FROM exonic_carriage JOIN subjects USING (sample_id) WHERE canonical GROUP BY gene_id, cnv_type
), tests AS (
    SELECT gene_id, cnv_type, a AS case_carriers, b AS control_carriers,
           (a + 0.5) * (controls - b + 0.5)::DOUBLE / ((b + 0.5) * (cases - a + 0.5)::DOUBLE) AS odds_ratio,
           least(1, greatest(1e-300, sum(exp(
               lgamma(cases + 1) + lgamma(controls + 1) + lgamma(a + b + 1) + lgamma(cases + controls - a - b + 1)
               - lgamma(cases + controls + 1) - lgamma(k + 1) - lgamma(cases - k + 1) - lgamma(a + b - k + 1)
               - lgamma(controls - a - b + k + 1))))) AS p_value
    FROM (SELECT *, unnest(generate_series(a, least(a + b, cases))) AS k FROM counts)
    GROUP BY ALL
)
SELECT * EXCLUDE (scaled), least(1, min(scaled) OVER (PARTITION BY cnv_type ORDER BY p_value DESC)) AS q_value
FROM (SELECT *, p_value / cume_dist() OVER (PARTITION BY cnv_type ORDER BY p_value) AS scaled FROM tests)
