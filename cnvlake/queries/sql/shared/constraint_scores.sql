-- Each transcript's LOEUF score as a number.
SELECT transcript, gene_id, canonical, mane_select, try_cast(lof_oe_ci_upper AS DOUBLE) AS loeuf,
       canonical AND gene_id LIKE 'ENS%' AS in_universe
FROM gene_constraints
