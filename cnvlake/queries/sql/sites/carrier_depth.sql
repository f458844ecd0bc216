-- Stretches over which a constant number of samples has a call.
SELECT genome_version, chrom, cnv_type, position AS start_pos, lead(position) OVER along - 1 AS end_pos,
       (sum(change) OVER along)::BIGINT AS carriers
FROM (SELECT genome_version, chrom, cnv_type, position, sum(step) AS change
      FROM (SELECT *, unnest([first_new, end_pos + 1]) AS position, unnest([1, -1]) AS step
            FROM sample_pieces WHERE first_new <= end_pos)
      GROUP BY ALL HAVING change != 0)
WINDOW along AS (PARTITION BY genome_version, chrom, cnv_type ORDER BY position)
QUALIFY carriers > 0
