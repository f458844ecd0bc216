-- The control totals that every stored layout of the call database must reproduce.
SELECT unnest(['tsv', 'csv', 'parquet', 'parquet_tree']) AS layout, *
FROM (SELECT genome_version, cohort_tag, count(*) AS row_count,
             count(DISTINCT nullif(sample_id, '')) AS samples, count(DISTINCT cnv_id) AS variants,
             coalesce(sum(length(note)), 0)::BIGINT AS note_chars,
             coalesce(sum(problematic_regions_overlap), 0) AS overlap_sum, max(called_at) AS last_called_at
      FROM call_database GROUP BY ALL)
