-- How many protein-coding hits of each build have a LOEUF score.
SELECT genome_version, canonical, count(*) AS n_hits, count(loeuf) AS scored_hits,
       count(*) FILTER (loeuf IS NULL AND gene_id IN (
           SELECT gene_id FROM constraint_scores WHERE canonical AND loeuf IS NOT NULL)) AS recoverable_hits,
       count(DISTINCT transcript_id) FILTER (loeuf IS NULL) AS unscored_transcripts,
       scored_hits / n_hits AS scored_share
FROM (SELECT 'GRCh38' AS genome_version, * FROM typed_effects
      UNION ALL BY NAME
      SELECT 'GRCh37' AS genome_version, * FROM gene_database_grch37)
WHERE biotype = 'protein_coding' AND transcript_id IS NOT NULL AND exon_overlap > 0
GROUP BY genome_version, canonical
