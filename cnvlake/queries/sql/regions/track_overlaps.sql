-- Each valid call's share in four kinds of unreliable sequence.
WITH pieces AS (
    SELECT genome_version, chrom, region_label, end_pos,
           greatest(start_pos, max(end_pos) OVER (PARTITION BY genome_version, chrom, region_label ORDER BY start_pos
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS first_pos
    FROM track_intervals QUALIFY first_pos < end_pos
), shares AS (
    SELECT genome_version, cnv_id,
           sum(bases) FILTER (region_label = 'segmentaldup') / length AS segmentaldup,
           sum(bases) FILTER (region_label = 'centromere') / length AS centromere,
           sum(bases) FILTER (region_label = 'telomere') / length AS telomere,
           sum(bases) FILTER (region_label = 'exclusion') / length AS exclusion
    FROM (SELECT v.*, region_label, least(v.end_pos, p.end_pos) - greatest(start_pos, first_pos) AS bases
          FROM distinct_variants v
          JOIN pieces p ON v.genome_version = p.genome_version AND v.chrom = p.chrom
                       AND start_pos < p.end_pos AND first_pos < v.end_pos)
    GROUP BY genome_version, cnv_id, length
)
SELECT sample_id, chrom, start_pos, end_pos, cnv_type, genome_version,
       coalesce(segmentaldup, 0) AS segmentaldup_overlap, coalesce(centromere, 0) AS centromere_overlap,
       coalesce(telomere, 0) AS telomere_overlap, coalesce(exclusion, 0) AS exclusion_overlap
FROM valid_calls LEFT JOIN shares USING (genome_version, cnv_id)
