-- Each transcript with its exon count and its share in problematic regions.
SELECT genome_version, seqname, start_pos AS transcript_start, end_pos AS transcript_stop,
       coalesce(gene_id, '') AS gene_id, coalesce(gene_name, '') AS gene_name, transcript_id,
       coalesce(transcript_biotype, '') AS transcript_biotype, coalesce(transcript_source, '') AS transcript_source,
       (SELECT count(*) FROM parsed_features e
        WHERE e.feature = 'exon' AND e.genome_version = t.genome_version AND e.transcript_id = t.transcript_id
       ) AS exon_count,
       (SELECT coalesce(sum(greatest(least(t.end_pos, r.end_pos) - greatest(t.start_pos - 1, r.first_pos), 0)), 0)
        FROM disjoint_regions r
        WHERE r.region_label = 'problematic_regions' AND r.genome_version = t.genome_version AND r.chrom = t.chrom
       ) / (end_pos - start_pos + 1) AS transcript_problematic_regions_overlap
FROM parsed_features t
WHERE feature = 'transcript'
