-- The finished GRCh38 call database.
SELECT * FROM call_database LEFT JOIN recurrent_flags USING (cnv_id) WHERE genome_version = 'GRCh38'
