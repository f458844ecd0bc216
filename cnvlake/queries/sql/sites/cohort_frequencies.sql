-- Each variant's own carriers and those of similar variants.
SELECT s.genome_version, s.cnv_id, count(DISTINCT sample_id) FILTER (similar_id = s.cnv_id) AS exact_carriers,
       count(DISTINCT sample_id) AS similar_carriers, similar_carriers / min(called) AS frequency
FROM similar_variants s
JOIN valid_calls c ON c.genome_version = s.genome_version AND c.cnv_id = similar_id
JOIN (SELECT genome_version, count(DISTINCT sample_id) AS called FROM valid_calls GROUP BY ALL) n
  ON n.genome_version = s.genome_version
GROUP BY s.genome_version, s.cnv_id
