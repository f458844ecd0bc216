-- The recurrent flag of each GRCh38 variant that has one.
SELECT cnv_id, rcnv_id || '_' || lower(cnv_id[-3:]) AS rcnv_id FROM geneset_matches WHERE is_best
