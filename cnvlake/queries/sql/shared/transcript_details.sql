-- The transcript table with one row per build and id.
SELECT DISTINCT ON (genome_version, transcript_id) * FROM transcript_database
ORDER BY gene_name, transcript_start, transcript_stop, transcript_problematic_regions_overlap
