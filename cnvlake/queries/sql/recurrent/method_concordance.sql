-- Carriers of each recurrent variant by gene set and by coordinates.
WITH loci AS (
    SELECT label, cnv_type, 'chr' || part.name AS chrom,
           try_cast(part.first AS BIGINT) AS first_base, try_cast(part.last AS BIGINT) AS last_base
    FROM (SELECT *, regexp_extract(trim(locus_grch38, ' '), '^(?:chr)?(\w+):([0-9]{1,10})-([0-9]{1,10})$',
                                   ['name', 'first', 'last']) AS part FROM recurrent_labels)
    WHERE first_base BETWEEN 1 AND last_base
), found AS (
    SELECT * FROM (SELECT DISTINCT rcnv_id AS label, sample_id, true AS by_genes
                   FROM valid_calls JOIN recurrent_flags USING (cnv_id) WHERE genome_version = 'GRCh38')
    FULL JOIN (SELECT DISTINCT label, sample_id, true AS by_position
               FROM valid_calls JOIN loci USING (chrom, cnv_type)
               WHERE genome_version = 'GRCh38'
                 AND least(end_pos, last_base) - greatest(start_pos, first_base) + 1
                     >= (last_base - first_base + 1) / 2)
      USING (label, sample_id)
)
SELECT rcnv_id, cnv_type, count(*) FILTER (by_genes AND by_position) AS both_methods,
       count(by_genes) - both_methods AS genes_only, count(by_position) - both_methods AS position_only,
       both_methods / nullif(count(sample_id), 0) AS agreement
FROM recurrent_labels LEFT JOIN found USING (label)
GROUP BY rcnv_id, cnv_type
