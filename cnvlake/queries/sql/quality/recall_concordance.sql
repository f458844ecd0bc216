-- Agreement between the first and the last batch of samples that were called again.
WITH ends AS (
    SELECT DISTINCT genome_version, sample_id, batch_id, chrom, cnv_type, start_pos, end_pos,
           min(batch_id) OVER of_sample AS first_batch_id, max(batch_id) OVER of_sample AS last_batch_id
    FROM valid_calls
    WINDOW of_sample AS (PARTITION BY genome_version, sample_id)
    QUALIFY first_batch_id < last_batch_id AND batch_id IN (first_batch_id, last_batch_id)
)
SELECT genome_version, sample_id, first_batch_id, last_batch_id,
       count(*) FILTER (is_first) AS first_variants, count(*) FILTER (NOT is_first) AS last_variants,
       count(*) FILTER (agrees AND is_first) AS first_matched,
       count(*) FILTER (agrees AND NOT is_first) AS last_matched,
       avg(agrees::INT) AS concordance
FROM (SELECT *, batch_id = first_batch_id AS is_first, EXISTS (
          SELECT 1 FROM ends b
          WHERE b.genome_version = a.genome_version AND b.sample_id = a.sample_id AND b.chrom = a.chrom
            AND b.cnv_type = a.cnv_type AND b.batch_id != a.batch_id
            AND 10 * (least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) + 1)
                >= 7 * (greatest(a.end_pos - a.start_pos, b.end_pos - b.start_pos) + 1)) AS agrees
      FROM ends a)
GROUP BY ALL
