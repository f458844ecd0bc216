-- Agreement of the built-in and the outside annotator on the GRCh38 variants that both annotated.
WITH own AS (
    SELECT * FROM own_gene_rows SEMI JOIN typed_effects USING (cnv_id) WHERE genome_version = 'GRCh38'
), verdicts AS (
    SELECT a.cnv_id IS NOT NULL AND b.cnv_id IS NOT NULL AS in_both,
           unnest(['row', 'gene_id', 'biotype', 'canonical', 'consequence', 'exon_overlap', 'transcript_overlap',
                   'gnomad_max_af']) AS field,
           unnest([in_both, a.gene_id IS NOT DISTINCT FROM b.gene_id, a.biotype IS NOT DISTINCT FROM b.biotype,
                   a.canonical IS NOT DISTINCT FROM b.canonical, a.consequence IS NOT DISTINCT FROM b.consequence,
                   a.exon_overlap IS NOT DISTINCT FROM b.exon_overlap,
                   a.transcript_overlap IS NOT DISTINCT FROM b.transcript_overlap,
                   a.gnomad_max_af = b.gnomad_max_af]) AS agrees
    FROM own a
    FULL JOIN (SELECT * FROM typed_effects SEMI JOIN own USING (cnv_id)) b
      ON a.cnv_id = b.cnv_id AND a.transcript_id IS NOT DISTINCT FROM b.transcript_id
)
SELECT field, count(*) FILTER (in_both OR field = 'row') AS compared, count(*) FILTER (in_both AND agrees) AS agreeing,
       agreeing / nullif(compared, 0) AS agreement
FROM verdicts GROUP BY field
