-- Observed and published carrier rates.
SELECT *, observed / nullif(cohort_size, 0) AS observed_rate, carriers / study_size AS published_rate,
       observed_rate / nullif(published_rate, 0) AS rate_ratio
FROM (SELECT p.*,
             (SELECT count(DISTINCT sample_id)
              FROM flagged_calls c JOIN cohort_samples USING (sample_id, genome_version)
              WHERE c.rcnv_id = label) AS observed,
             (SELECT count(*) FROM cohort_samples WHERE genome_version = 'GRCh38') AS cohort_size
      FROM (SELECT DISTINCT * FROM published_rates WHERE carriers IS NOT NULL AND study_size > 0) p
      JOIN recurrent_labels USING (rcnv_id, cnv_type))
