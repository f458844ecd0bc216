-- Variants grouped by chains of similarity.
WITH RECURSIVE reached AS (
    SELECT genome_version, cnv_id, cnv_id AS member FROM distinct_variants
    UNION
    SELECT r.genome_version, r.cnv_id, similar_id
    FROM reached r JOIN similar_variants s ON s.genome_version = r.genome_version AND s.cnv_id = member
), clusters AS (
    SELECT r.genome_version, r.cnv_id, first(member ORDER BY start_pos, end_pos) AS cluster_id,
           count(*) AS cluster_variants, min(start_pos) AS cluster_start, max(end_pos) AS cluster_end
    FROM reached r JOIN distinct_variants v ON v.genome_version = r.genome_version AND v.cnv_id = member
    GROUP BY ALL
)
SELECT genome_version, cnv_id, cluster_id, cluster_variants, cluster_samples, cluster_start, cluster_end
FROM clusters
JOIN (SELECT genome_version, cluster_id, count(DISTINCT sample_id) AS cluster_samples
      FROM valid_calls JOIN clusters USING (genome_version, cnv_id) GROUP BY ALL) USING (genome_version, cluster_id)
