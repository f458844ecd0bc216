-- Each sample's distinct valid calls, with first_new as the first base that no earlier call of its type covers.
SELECT *, greatest(start_pos, 1 + max(end_pos) OVER (
              PARTITION BY genome_version, sample_id, chrom, cnv_type ORDER BY start_pos, end_pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS first_new
FROM (SELECT DISTINCT genome_version, sample_id, chrom, cnv_type, start_pos, end_pos FROM valid_calls)
