-- Overlapping deletions and duplications of one sample and batch.
SELECT DISTINCT genome_version, sample_id, batch_id, a.cnv_id AS del_cnv_id, b.cnv_id AS dup_cnv_id,
       least(a.end_pos, b.end_pos) - greatest(a.start_pos, b.start_pos) + 1 AS overlap_bp,
       overlap_bp / (least(a.end_pos - a.start_pos, b.end_pos - b.start_pos) + 1) AS shorter_share
FROM valid_calls a JOIN valid_calls b USING (genome_version, sample_id, batch_id, chrom)
WHERE a.cnv_type = 'DEL' AND b.cnv_type = 'DUP' AND overlap_bp > 0
