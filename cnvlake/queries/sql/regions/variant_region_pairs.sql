-- Each variant with the catalog regions that it overlaps.
SELECT genome_version, cnv_id, region_label, region_start, region_end, coalesce(bases, 0) AS overlap_bp
FROM distinct_variants
LEFT JOIN (SELECT genome_version, cnv_id, region_label, r.start_pos AS region_start, r.end_pos AS region_end,
                  least(v.end_pos, r.end_pos) - greatest(v.start_pos, r.start_pos) AS bases
           FROM distinct_variants v JOIN (SELECT DISTINCT * FROM genome_regions) r USING (genome_version, chrom)
           WHERE bases > 0) USING (genome_version, cnv_id)
