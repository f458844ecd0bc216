-- chrX carriers per thousand registered samples, by sex and region.
WITH sexes AS (
    SELECT *, count(*) OVER (PARTITION BY genome_version, sex) AS registered
    FROM (SELECT genome_version, sample_id,
                 CASE WHEN upper(sex) IN ('F', 'M') THEN upper(sex) ELSE 'unknown' END AS sex FROM cohort_samples)
), places AS (
    SELECT genome_version, chrom, start_pos, end_pos, min(region_label) AS place
    FROM covered_bases
    WHERE region_label IN ('PAR1', 'PAR2', 'XTR') AND 2 * bases >= end_pos - start_pos + 1
    GROUP BY ALL
)
SELECT genome_version, sex, coalesce(place, 'other') AS x_region, cnv_type, count(DISTINCT sample_id) AS carriers,
       count(DISTINCT cnv_id) AS n_variants, 1000 * carriers / min(registered) AS per_thousand
FROM valid_calls
JOIN sexes USING (genome_version, sample_id)
LEFT JOIN places USING (genome_version, chrom, start_pos, end_pos)
WHERE chrom = 'chrX'
GROUP BY genome_version, sex, x_region, cnv_type
