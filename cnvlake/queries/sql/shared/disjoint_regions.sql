-- The region catalog with every base of a label in one row only.
SELECT genome_version, chrom, region_label,
       greatest(r.start_pos, max(end_pos) OVER earlier) AS first_pos, end_pos
FROM genome_regions r
WINDOW earlier AS (PARTITION BY genome_version, chrom, region_label ORDER BY r.start_pos, end_pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY first_pos < end_pos
