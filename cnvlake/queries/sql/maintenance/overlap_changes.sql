-- The variants whose problematic overlap differs under the next region catalog.
SELECT genome_version, cnv_id, problematic_regions_overlap AS old_overlap, coalesce(share, 0) AS new_overlap,
       count(*) AS call_rows,
       CASE WHEN new_overlap >= 0.5 AND old_overlap < 0.5 THEN 'now_excluded'
            WHEN old_overlap >= 0.5 AND new_overlap < 0.5 THEN 'now_included' ELSE 'same_side' END AS effect
FROM measured_calls
LEFT JOIN (SELECT genome_version, cnv_id,
                  sum(least(v.end_pos, r.end_pos) - greatest(v.start_pos, r.start_pos)) / length AS share
           FROM distinct_variants v JOIN region_catalog r USING (genome_version, chrom)
           WHERE region_label = 'problematic_regions' AND v.start_pos < r.end_pos AND r.start_pos < v.end_pos
           GROUP BY genome_version, cnv_id, length) USING (genome_version, cnv_id)
WHERE valid AND old_overlap != new_overlap
GROUP BY genome_version, cnv_id, old_overlap, new_overlap
