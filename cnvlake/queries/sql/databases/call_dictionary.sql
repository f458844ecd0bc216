-- Histograms and most frequent values of the flagged GRCh38 call database.
WITH numbers AS (
    SELECT *, min(value) OVER same_column AS min_value, max(value) OVER same_column AS max_value,
           coalesce(nullif((max_value - min_value) / 50, 0), 1) AS width
    FROM (SELECT COLUMNS(['start_pos', 'end_pos', 'copy_number', 'num_probes', 'log_ratio', 'confidence',
                          'two_algorithm_overlap', 'batch_id', 'problematic_regions_overlap'])::DOUBLE
          FROM flagged_calls) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    WHERE isfinite(value)
    WINDOW same_column AS (PARTITION BY column_name)
), texts AS (
    SELECT column_name, value, count(*) AS row_count
    FROM (SELECT cnv_id, sample_id, chrom, cnv_type, note, cohort_tag, genome_version, rcnv_id
          FROM flagged_calls) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, 'histogram' AS kind, floor((value - min_value) / width)::BIGINT AS ordinal, NULL AS top_value,
       min_value + ordinal * width AS bin_start, min_value, max_value, count(*) AS row_count
FROM numbers GROUP BY column_name, ordinal, min_value, max_value, width
UNION ALL
SELECT column_name, 'top',
       row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value NULLS LAST) AS rank,
       value, NULL, NULL, NULL, row_count
FROM texts QUALIFY rank <= 20
