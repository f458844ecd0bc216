-- Every call with its share in problematic regions and whether it is valid.
SELECT c.* EXCLUDE (reasons),
       CASE WHEN cnv_id IS NOT NULL AND start_pos <= end_pos
            THEN coalesce(bases, 0) / (end_pos - start_pos + 1) END AS problematic_regions_overlap,
       len(reasons) = 0 AS valid
FROM checked_calls c
LEFT JOIN (SELECT * FROM covered_bases WHERE region_label = 'problematic_regions')
  USING (genome_version, chrom, start_pos, end_pos)
