-- Each sample's variants, and the trimming pass that drops it.
WITH RECURSIVE counts AS (
    SELECT cohort_tag, sample_id, count(DISTINCT cnv_id) AS n_variants FROM valid_calls GROUP BY ALL
), passes AS (
    SELECT *, 0 AS pass, false AS dropped, true AS goes_on FROM counts
    UNION ALL
    SELECT cohort_tag, sample_id, n_variants, pass + 1, is_high, bool_or(is_high) OVER (PARTITION BY cohort_tag)
    FROM (SELECT *, count(*) OVER cohort AS n, sum(n_variants) OVER cohort AS total,
                 sum(n_variants * n_variants) OVER cohort AS squares, n * n_variants - total AS excess,
                 excess > 0 AND excess * excess > 9 * (n * squares - total * total) AS is_high
          FROM passes WHERE goes_on AND NOT dropped
          WINDOW cohort AS (PARTITION BY cohort_tag))
)
SELECT cohort_tag, sample_id, n_variants, max(pass) FILTER (dropped) AS dropped_round FROM passes GROUP BY ALL
