-- Each recurrent flag's odds ratio over all strata. The normal tails are Craig's integral, by the midpoint rule.
WITH flags AS (
    SELECT 'GRCh38' AS genome_version, * FROM recurrent_flags UNION ALL SELECT 'GRCh37', * FROM recurrent_flags_grch37
), subjects AS (
    SELECT *, unnest((SELECT list(label) FROM recurrent_labels)) AS label
    FROM cohort_samples WHERE affected IS NOT NULL AND withdrawn_at IS NULL
), strata AS (
    SELECT label, count(*)::DOUBLE AS n,
           count(carries) FILTER (affected) AS a, count(carries) FILTER (NOT affected) AS b,
           count(*) FILTER (affected) - a AS c, count(*) FILTER (NOT affected) - b AS d
    FROM subjects
    LEFT JOIN (SELECT DISTINCT genome_version, sample_id, rcnv_id AS label, true AS carries
               FROM identified_calls JOIN flags USING (genome_version, cnv_id)) USING (genome_version, sample_id, label)
    GROUP BY label, genome_version, cohort_tag, ancestry
), sums AS (
    SELECT label, sum(a) AS cases, sum(b) AS controls, sum(a * d / n) AS r, nullif(sum(b * c / n), 0) AS s,
           sum((a + d) * a * d / n ^ 2) AS pr, sum(((a + d) * b * c + (b + c) * a * d) / n ^ 2) AS mixed,
           sum((b + c) * b * c / n ^ 2) AS qs,
           sum(a - (a + b) * (a + c) / n) ^ 2
               / nullif(sum((a + b) * (c + d) / n ^ 2 * (a + c) * (b + d) / (n - 1)) FILTER (n > 1), 0) AS chi_square
    FROM strata GROUP BY label
)
SELECT label AS rcnv_id, coalesce(cases, 0)::BIGINT AS case_carriers, coalesce(controls, 0)::BIGINT AS control_carriers,
       r / s AS odds_ratio,
       CASE WHEN r > 0 THEN sqrt((pr / r ^ 2 + mixed / (r * s) + qs / s ^ 2) / 2) END AS log_std_error,
       CASE WHEN chi_square IS NOT NULL THEN greatest(1e-300, list_avg([
           2 * t * exp(-chi_square / 2 / sin(pi() / 2 * t * t) ^ 2) FOR t IN [(k + 0.5) / 20000 FOR k IN range(20000)]
       ])) END AS p_value
FROM recurrent_labels LEFT JOIN sums USING (label)
