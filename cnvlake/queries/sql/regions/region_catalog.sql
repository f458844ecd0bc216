-- The next region catalog.
SELECT chrom, min(start_pos) AS start_pos, max(end_pos) AS end_pos,
       'problematic_regions' AS region_label, genome_version
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY genome_version, chrom ORDER BY start_pos) AS run
      FROM (SELECT *, start_pos > max(end_pos) OVER (PARTITION BY genome_version, chrom ORDER BY start_pos
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
            FROM track_intervals WHERE region_label NOT IN ('PAR1', 'PAR2', 'XTR')))
GROUP BY genome_version, chrom, run
UNION
SELECT * FROM track_intervals WHERE region_label IN ('PAR1', 'PAR2', 'XTR')
