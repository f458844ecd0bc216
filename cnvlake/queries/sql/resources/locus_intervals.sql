-- The readable candidate loci as intervals.
SELECT DISTINCT rcnv_id, genome_version, part.name AS seqname,
       try_cast(part.first AS BIGINT) AS start_pos, try_cast(part.last AS BIGINT) AS end_pos
FROM (SELECT rcnv_id, unnest(['GRCh37', 'GRCh38']) AS genome_version,
             regexp_extract(trim(unnest([locus_grch37, locus_grch38]), ' '),
                            '^(?:chr)?([1-9]|1[0-9]|2[0-2]|X|Y):([0-9]{1,10})-([0-9]{1,10})$',
                            ['name', 'first', 'last']) AS part
      FROM candidate_loci)
WHERE rcnv_id IS NOT NULL AND start_pos BETWEEN 1 AND end_pos
