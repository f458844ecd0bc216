-- Each GRCh38 variant id's rows in both databases.
SELECT cnv_id, coalesce(calls, 0) AS call_rows, coalesce(genes, 0) AS gene_rows,
       CASE WHEN calls > 0 AND genes > 0 THEN 'linked' WHEN calls IS NULL THEN 'no_calls'
            WHEN NOT any_valid THEN 'invalid' WHEN length > 100000000 THEN 'oversized' ELSE 'pending' END AS link_status
FROM (SELECT cnv_id, count(*) AS calls, bool_or(len(reasons) = 0) AS any_valid, max(end_pos - start_pos + 1) AS length
      FROM checked_calls WHERE genome_version = 'GRCh38' AND cnv_id IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT cnv_id, count(*) AS genes FROM typed_effects GROUP BY ALL) USING (cnv_id)
