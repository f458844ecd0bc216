-- The gene universe, ranked by LOEUF, once for each type and filter.
SELECT *, unnest([false, true]) AS filtered
FROM (SELECT transcript, gene_id, loeuf, row_number() OVER (ORDER BY loeuf NULLS LAST, gene_id, transcript) AS rank,
             unnest(['DEL', 'DUP']) AS cnv_type
      FROM constraint_scores WHERE in_universe)
