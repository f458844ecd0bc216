"""Statistical models that relate carrier status to gene constraint, disease and population structure."""

import json
import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.calls import CNV_ID, EXPLODE_CNV_TYPES
from cnvlake.functions.intervals import TRANSCRIPT
from cnvlake.functions.samples import SEX
from cnvlake.functions.sql import exprs
from cnvlake.genome import CNV_TYPES
from cnvlake.operators.blocked_axes import blocked_principal_axes
from cnvlake.operators.lookup import Lookup
from cnvlake.operators.principal_axes import principal_axes
from cnvlake.operators.regression import fit_glm
from cnvlake.operators.statistics import (
    mantel_haenszel,
    with_fisher_p_value,
    with_q_value,
)
from cnvlake.plans.calls import VARIANT_KEYS, valid_calls
from cnvlake.plans.carriers import (
    join_calls_to_genes,
    rare_carrier_counts,
    sample_burden,
)
from cnvlake.plans.gene_model import transcripts
from cnvlake.plans.genes import IS_CANONICAL_HIT, constraint_scores
from cnvlake.plans.recurrent import explode_catalog_labels
from cnvlake.session import checkpoint, checkpoint_with_total, run_concurrently

# A variant is a marker if carriers and non-carriers each make up at least this percentage of samples.
MIN_MARKER_PERCENT = 1
# Up to this many markers, every task receives all loadings. Above that, loadings are partitioned into blocks.
MAX_MARKERS_IN_MEMORY = 20_000


def case_control_tests(
    calls: DataFrame, gene_db: DataFrame, samples: DataFrame
) -> DataFrame:
    """Run Fisher's exact test for an excess of carriers among affected samples, per gene and CNV type."""
    keys = ["gene_id", "cnv_type"]
    subjects = Lookup(
        samples.where("affected IS NOT NULL").select("sample_id", "affected"),
        ["sample_id"],
    )
    n_cases, n_controls = subjects.table.agg(
        *exprs("count_if(affected)", "count_if(NOT affected)")
    ).first()
    tables = (
        subjects.join(join_calls_to_genes(calls, gene_db, IS_CANONICAL_HIT))
        .select(*keys, "sample_id", "affected")
        .distinct()
        .groupBy(*keys)
        .agg(*exprs("count_if(affected) AS a", "count_if(NOT affected) AS b"))
        .selectExpr("*", f"{n_cases} - a AS c", f"{n_controls} - b AS d")
    )
    return with_q_value(with_fisher_p_value(tables, keys), ["cnv_type"]).selectExpr(
        *keys,
        "a AS case_carriers",
        "b AS control_carriers",
        "(a + 0.5D) * (d + 0.5D) / ((b + 0.5D) * (c + 0.5D)) AS odds_ratio",
        "p_value",
        "q_value",
    )


def estimate_recurrent_risks(
    flagged_calls: DataFrame, catalog: DataFrame, samples: DataFrame
) -> DataFrame:
    """Estimate the odds ratio of being affected for each recurrent deletion and duplication.

    Uses consenting samples with known affected status. The analysis is stratified by build, cohort and
    ancestry to control for confounding, with null treated as its own category.
    """
    keys = ["genome_version", "sample_id"]
    stratum = "struct(genome_version, cohort_tag, ancestry) AS stratum"
    subjects = samples.where(
        "affected IS NOT NULL AND withdrawn_at IS NULL"
    ).selectExpr(*keys, "affected", stratum)
    sizes = subjects.groupBy("stratum").agg(
        *exprs("count_if(affected) AS cases", "count_if(NOT affected) AS controls")
    )
    carriers = (
        flagged_calls.where("rcnv_id IS NOT NULL")
        .selectExpr(*keys, "rcnv_id AS label")
        .distinct()
    )
    counts = exprs("count_if(affected) AS a", "count_if(NOT affected) AS b")
    tables = Lookup(sizes, ["stratum"]).join(
        carriers.join(subjects, keys).groupBy("label", "stratum").agg(*counts)
    )
    pooled = mantel_haenszel(
        tables.selectExpr("*", "cases - a AS c", "controls - b AS d"), ["label"]
    )
    return (
        explode_catalog_labels(catalog)
        .join(pooled, "label", "left")
        .selectExpr(
            "label AS rcnv_id",
            "coalesce(a, 0) AS case_carriers",
            "coalesce(b, 0) AS control_carriers",
            "odds_ratio",
            "log_std_error",
            "p_value",
        )
    )


def carrier_rate_model(
    calls: DataFrame, gene_db: DataFrame, constraints: DataFrame, features: DataFrame
) -> DataFrame:
    """Fit a Poisson regression of per-gene rare-variant carrier counts on LOEUF and log length, per CNV type."""
    spark = calls.sparkSession
    lengths = (
        transcripts(features)
        .groupBy("transcript_id")
        .agg(F.expr(f"ln(max({TRANSCRIPT.length})) AS log_length"))
    )
    genes = checkpoint(
        constraint_scores(constraints)
        .where("in_universe AND loeuf IS NOT NULL")
        .join(lengths, F.expr("transcript = transcript_id"))
        .selectExpr("gene_id", "loeuf", "log_length", EXPLODE_CNV_TYPES)
        .join(rare_carrier_counts(calls, gene_db), ["gene_id", "cnv_type"], "left")
        .fillna(0, ["carriers"])
    )

    def fit(cnv_type: str) -> list[tuple]:
        observations = genes.where(f"cnv_type = '{cnv_type}'")
        n_genes = observations.count()
        estimates = fit_glm(
            observations, "carriers", ["loeuf", "log_length"], "poisson"
        )
        return [
            (cnv_type, term, coefficient, _safe_exp(coefficient), n_genes)
            for term, coefficient, _ in estimates
        ]

    fits = run_concurrently(spark, *(partial(fit, cnv_type) for cnv_type in CNV_TYPES))
    schema = "cnv_type string, term string, coefficient double, rate_ratio double, n_genes bigint"
    return spark.createDataFrame([row for rows in fits for row in rows], schema)


def burden_risk_model(
    calls: DataFrame, gene_db: DataFrame, samples: DataFrame
) -> DataFrame:
    """Fit a logistic regression of affected status on sex and constraint-weighted deletion and duplication burden."""
    subjects = samples.where(f"affected IS NOT NULL AND {SEX} != 'unknown'")
    observations = checkpoint(
        sample_burden(calls, gene_db, subjects).selectExpr(
            "affected",
            f"double({SEX} = 'M') AS male",
            "log1p(del_inverse_loeuf) AS del_burden",
            "log1p(dup_inverse_loeuf) AS dup_burden",
        )
    )
    sample_counts = observations.agg(*exprs("count(*)", "count_if(affected)")).first()
    estimates = fit_glm(
        observations, "affected", ["male", "del_burden", "dup_burden"], "binomial"
    )
    return calls.sparkSession.createDataFrame(
        [
            (term, coefficient, _safe_exp(coefficient), error, *sample_counts)
            for term, coefficient, error in estimates
        ],
        "term string, coefficient double, odds_ratio double, std_error double, n_samples bigint, n_affected bigint",
    )


def _safe_exp(coefficient: float | None) -> float | None:
    if coefficient is None:
        return None
    try:
        return math.exp(coefficient)
    except OverflowError:
        return math.inf


class PCAResult(NamedTuple):
    """Per-sample principal component scores and per-marker loadings."""

    scores: DataFrame
    markers: DataFrame


def principal_components(
    calls: DataFrame, n_axes: int = 2, markers_in_memory: int = MAX_MARKERS_IN_MEMORY
) -> PCAResult:
    """Run PCA on one build's samples, using standardized carrier status for common variants.

    The marker count is at most 100 times the mean number of variants per sample, regardless of the
    sample count. Up to `markers_in_memory`, markers and their loadings are collected to the driver.
    Above that they stay distributed, with the same result.
    """
    calls = valid_calls(calls).select("sample_id", *VARIANT_KEYS)
    n_samples = calls.select("sample_id").distinct().count()
    common_variants = (
        calls.groupBy(*VARIANT_KEYS)
        .agg(F.expr("count(DISTINCT sample_id) AS carriers"))
        .where(
            f"100 * least(carriers, {n_samples} - carriers) >= {MIN_MARKER_PERCENT * n_samples}"
        )
    )
    markers, n_markers = checkpoint_with_total(common_variants, "1L")
    run_pca = _in_memory_pca if n_markers <= markers_in_memory else _blocked_pca
    return run_pca(calls, markers, n_samples, n_axes)


def _blocked_pca(
    calls: DataFrame, markers: DataFrame, n_samples: int, n_axes: int
) -> PCAResult:
    markers = markers.selectExpr(
        f"{CNV_ID} AS cnv_id", "*", f"carriers / {n_samples} AS mean"
    )
    markers = markers.selectExpr("*", "sqrt(mean * (1 - mean)) AS deviation")
    sample_markers = Lookup(markers.select(*VARIANT_KEYS, "cnv_id"), VARIANT_KEYS).join(
        calls, "left"
    )
    sample_markers = checkpoint(sample_markers.select("sample_id", "cnv_id").distinct())
    entries = sample_markers.dropna().toDF("row", "column")
    columns = markers.selectExpr("cnv_id AS column", "mean")
    axes = checkpoint(blocked_principal_axes(entries, columns, n_samples, n_axes))

    pc_numbers = range(1, n_axes + 1)
    signs = axes.selectExpr(
        *(
            f"sign(max_by(loadings[{n - 1}], abs(loadings[{n - 1}])))"
            for n in pc_numbers
        )
    ).first()
    loadings = (
        f"{sign}D * loadings[{n - 1}] AS loading{n}"
        for n, sign in zip(pc_numbers, signs)
    )
    markers = markers.join(axes.selectExpr("column AS cnv_id", *loadings), "cnv_id")
    # Decimal sums are order-independent, so samples with the same markers get identical scores.
    decimal_weights = (
        f"CAST(loading{n} / deviation AS decimal(18, 15)) AS weight{n}"
        for n in pc_numbers
    )
    weights = Lookup(markers.selectExpr("cnv_id", "mean", *decimal_weights), ["cnv_id"])
    offsets = weights.table.selectExpr(
        *(f"sum(mean * weight{n})" for n in pc_numbers)
    ).first()
    scores = (
        f"coalesce(sum(weight{n}), 0) - {offset}D AS pc{n}"
        for n, offset in zip(pc_numbers, offsets)
    )
    by_sample = weights.join(sample_markers, "left").groupBy("sample_id")
    return PCAResult(
        by_sample.agg(*exprs("count(cnv_id) AS n_markers", *scores)), markers
    )


def _in_memory_pca(
    calls: DataFrame, markers: DataFrame, n_samples: int, n_axes: int
) -> PCAResult:
    markers = markers.toArrow().sort_by([(name, "ascending") for name in VARIANT_KEYS])
    markers = markers.append_column("marker", pa.array(range(len(markers)), pa.int32()))
    spark = calls.sparkSession
    profiles = checkpoint(
        Lookup(spark.createDataFrame(markers.drop_columns("carriers")), VARIANT_KEYS)
        .join(calls, "left")
        .groupBy("sample_id")
        .agg(F.expr("sort_array(collect_set(marker)) AS carried"))
    )

    means = markers["carriers"].to_numpy() / max(n_samples, 1)
    std_devs = np.sqrt(means * (1 - means))
    axes = principal_axes(profiles.select("carried"), n_samples, means, n_axes)

    scores = []
    markers = markers.append_column("mean", [means]).append_column(
        "deviation", [std_devs]
    )
    for pc_number, loadings in enumerate(axes.T, start=1):
        markers = markers.append_column(f"loading{pc_number}", [loadings])
        weights = loadings / std_devs
        weights_col = f"weights{pc_number}"
        profiles = profiles.withColumn(
            weights_col,
            F.from_json(F.lit(json.dumps(weights.tolist())), "array<double>"),
        )
        offset = f"{0.0 - means @ weights}D"
        scores.append(
            f"aggregate(carried, {offset}, (score, marker) -> score + {weights_col}[marker]) AS pc{pc_number}"
        )
    return PCAResult(
        profiles.selectExpr("sample_id", "bigint(size(carried)) AS n_markers", *scores),
        spark.createDataFrame(markers).selectExpr(
            f"{CNV_ID} AS cnv_id", "* EXCEPT (marker)"
        ),
    )
