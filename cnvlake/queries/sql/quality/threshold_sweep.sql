-- What each quality threshold keeps, and how much of it was confirmed.
WITH findings AS (
    SELECT sample_id, cnv_id, cnv_type, max(two_algorithm_overlap) AS quality
    FROM measured_calls WHERE valid AND problematic_regions_overlap < 0.5 GROUP BY ALL
), verdicts AS (
    SELECT sample_id, cnv_id, last(confirmed ORDER BY tested_at, validation_id) AS verdict
    FROM call_validations WHERE confirmed IS NOT NULL GROUP BY ALL
)
SELECT t.cnv_type, threshold_pct, count(cnv_id) AS kept_findings, count(DISTINCT sample_id) AS kept_samples,
       count(verdict) AS n_tested, count(*) FILTER (verdict) AS n_confirmed,
       n_confirmed / nullif(n_tested, 0) AS confirmed_share
FROM (SELECT cnv_type, unnest(range(0, 101, 10))::INT AS threshold_pct
      FROM (SELECT unnest(['DEL', 'DUP']) AS cnv_type)) t
LEFT JOIN findings f ON f.cnv_type = t.cnv_type AND quality >= threshold_pct / 100
LEFT JOIN verdicts USING (sample_id, cnv_id)
GROUP BY t.cnv_type, threshold_pct
