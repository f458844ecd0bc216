"""Exact statistics computed from aggregated counts, so no task has to hold a whole group in memory."""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnvlake.functions.sql import CUMULATIVE_FRAME, exprs, over
from cnvlake.operators.lookup import Lookup

MIN_PROBABILITY = 1e-300


def weighted_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    bucket_width: int = 2**14,
) -> DataFrame:
    """Return `keys` and the exact `median` of the integer `value`, using `weight` as a frequency weight.

    A coarse histogram finds the bucket of each middle rank, and only those buckets are sorted.
    Keys may be null. `df` is read twice.
    """
    bucketed = df.selectExpr(
        f"struct({', '.join(keys)}) AS key",
        f"{value} DIV {bucket_width} AS bucket",
        f"{value} AS value",
        f"{weight} AS weight",
    )
    median_buckets = (
        bucketed.groupBy("key", "bucket")
        .agg(F.expr("sum(weight) AS weight"))
        .selectExpr(
            "*",
            f"sum(weight) {over(['key'], 'bucket', CUMULATIVE_FRAME)} - weight AS below",
            "sum(weight) OVER (PARTITION BY key) AS total",
        )
        .selectExpr(
            "*",
            "posexplode(array((total + 1) DIV 2 - below, total DIV 2 + 1 - below)) AS (side, rank)",
        )
        .where("rank BETWEEN 1 AND weight")
        .select("key", "bucket", "side", "rank")
    )
    return (
        Lookup(median_buckets, ["key", "bucket"])
        .join(bucketed)
        .groupBy("key", "side", "rank", "value")
        .agg(F.expr("sum(weight) AS weight"))
        .selectExpr(
            "*",
            f"sum(weight) {over(['key', 'side'], 'value', CUMULATIVE_FRAME)} AS reached",
        )
        .where("reached - weight < rank AND rank <= reached")
        .groupBy("key")
        .agg(F.expr("avg(value) AS median"))
        .select("key.*", "median")
    )


def with_fisher_p_value(tables: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `p_value` from a one-sided Fisher's exact test (upper tail of `a`) on each 2x2 table `a b / c d`.

    `keys` uniquely identify a table. Each table is exploded into the possible values of `a`, weighted
    by the cumulative product of hypergeometric ratios. Values further than 20 * sqrt(a + b) from the
    mean are omitted: by Hoeffding's bound their probability is below the smallest double.
    """
    mean = "(a + b) * ((a + c) / (a + b + c + d))"
    max_deviation = "20 * sqrt(a + b)"
    outcomes = tables.selectExpr(
        "*",
        f"greatest(0, a - d, floor({mean} - {max_deviation})) AS lowest",
        f"least(a + b, a + c, ceil({mean} + {max_deviation})) AS highest",
    )
    outcomes = outcomes.repartition(*keys).selectExpr(
        "*", "explode(sequence(lowest, highest)) AS k"
    )
    log_ratio = (
        "if(k = lowest, 0D, ln((a + c - k + 1) / k * (a + b - k + 1) / (d - a + k)))"
    )
    upper_tail = "sum(if(k >= a, weight, 0)) / sum(weight)"
    return (
        outcomes.selectExpr(
            "*", f"sum({log_ratio}) {over(keys, 'k', CUMULATIVE_FRAME)} AS log_weight"
        )
        .selectExpr(
            "*",
            f"exp(log_weight - max(log_weight) OVER (PARTITION BY {', '.join(keys)})) AS weight",
        )
        .groupBy(*tables.columns)
        .agg(F.expr(f"least(greatest({upper_tail}, {MIN_PROBABILITY}), 1) AS p_value"))
    )


def mantel_haenszel(tables: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool per-stratum 2x2 contingency tables `a b / c d` by `keys`.

    Returns the totals of `a` and `b`, the Mantel-Haenszel `odds_ratio`, the Robins-Breslow-Greenland
    `log_std_error`, and the `p_value` of the Cochran-Mantel-Haenszel test without continuity correction.
    Undefined statistics are null. Strata with a single observation do not affect the statistics.
    """

    @F.arrow_udf("double")
    def erfc(values: pa.Array) -> pa.Array:
        return pa.array(
            [
                None if value is None else math.erfc(value)
                for value in values.to_pylist()
            ],
            pa.float64(),
        )

    terms = {
        "a": "a",
        "b": "b",
        "r": "r",
        "s": "s",
        "pr": "p * r",
        "ps_qr": "p * s + q * r",
        "qs": "q * s",
        "variance": "try_divide((a + b) / n * (c + d) / n * (a + c) * (b + d), n - 1)",
    }
    log_variance = "pr / (2 * r * r) + ps_qr / (2 * r * s) + qs / (2 * s * s)"
    return (
        tables.selectExpr("*", "double(a + b + c + d) AS n")
        .selectExpr(
            "*",
            "a / n * d AS r",
            "b / n * c AS s",
            "(a + d) / n AS p",
            "(b + c) / n AS q",
        )
        .groupBy(*keys)
        .agg(*exprs(*(f"sum({term}) AS {name}" for name, term in terms.items())))
        .withColumn("tails", erfc(F.expr("try_divide(abs(r - s), sqrt(2 * variance))")))
        .selectExpr(
            *keys,
            "a",
            "b",
            "try_divide(r, s) AS odds_ratio",
            f"if(r > 0 AND s > 0, sqrt({log_variance}), NULL) AS log_std_error",
            f"if(tails < {MIN_PROBABILITY}, {MIN_PROBABILITY}, tails) AS p_value",
        )
    )


def with_q_value(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `q_value`, the Benjamini-Hochberg adjusted `p_value` within each test family defined by `keys`."""
    n_tests = f"count(*) OVER (PARTITION BY {', '.join(keys)})"
    return (
        df.selectExpr(
            "*", f"p_value * {n_tests} / count(*) {over(keys, 'p_value')} AS scaled"
        )
        .selectExpr(
            "*", f"least(min(scaled) {over(keys, 'p_value DESC')}, 1) AS q_value"
        )
        .drop("scaled")
    )


def with_dropped_round(
    df: DataFrame, keys: Sequence[str], count_col: str, max_z_score: int = 3
) -> DataFrame:
    """Add `dropped_round`, the sigma-clipping round that drops the row as an outlier, or null if none does.

    Each round drops the rows more than `max_z_score` population standard deviations above the mean
    of their group's remaining rows. Rounds use exact integer arithmetic on the group's histogram, which
    has at most sqrt(2 * total count) entries. `df` is read twice.
    """

    def find_outliers(histogram):
        histogram = histogram.sort_by([(count_col, "descending")])
        entries = list(
            zip(histogram[count_col].to_pylist(), histogram["weight"].to_pylist())
        )
        rounds = []
        while True:
            remaining = entries[len(rounds) :]
            n, total, sum_squares = (
                sum(weight * x**power for x, weight in remaining) for power in range(3)
            )
            threshold = max_z_score**2 * (n * sum_squares - total**2)
            n_dropped = sum(
                n * x > total and (n * x - total) ** 2 > threshold for x, _ in remaining
            )
            if not n_dropped:
                break
            rounds += [rounds[-1] + 1 if rounds else 1] * n_dropped
        outliers = histogram.drop_columns("weight")[: len(rounds)]
        return outliers.append_column("dropped_round", pa.array(rounds, pa.int32()))

    histograms = df.groupBy(*keys, count_col).agg(F.expr("count(*) AS weight"))
    schema = df.selectExpr(*keys, count_col, "int(NULL) AS dropped_round").schema
    return Lookup(
        histograms.groupBy(*keys).applyInArrow(find_outliers, schema),
        [*keys, count_col],
    ).join(df, "left")


def bootstrap_totals(
    df: DataFrame,
    keys: Sequence[str],
    count_col: str,
    n_units: int,
    n_replicates: int,
    seed: int,
) -> DataFrame:
    """Bootstrap each group's total of `count_col` by resampling `n_units` units with replacement.

    `df` has one row per group and unit; missing units count as 0. Returns `keys`, the observed
    `total`, the bootstrap standard error (`total_se`) and the 95% percentile interval (`total_low`,
    `total_high`).

    Units with equal counts are interchangeable, so each replicate is a multinomial draw from the
    group's histogram, and its cost does not depend on the number of units.
    """
    stat_cols = ("total", "total_se", "total_low", "total_high")

    def resample(group_key, histogram):
        histogram = histogram.sort_by(count_col)
        counts = histogram[count_col].to_numpy()
        weights = histogram["weight"].to_numpy()
        probabilities = np.append(weights, n_units - weights.sum()) / n_units
        rng = np.random.default_rng(
            [seed, zlib.crc32(repr([key.as_py() for key in group_key]).encode())]
        )
        totals = rng.multinomial(n_units, probabilities, n_replicates)[:, :-1] @ counts
        values = (
            weights @ counts,
            totals.std(ddof=1),
            *np.percentile(totals, [2.5, 97.5]),
        )
        summary = histogram.select(keys)[:1]
        for name, value in zip(stat_cols, values):
            summary = summary.append_column(name, [[float(value)]])
        return summary

    schema = df.selectExpr(
        *keys, *(f"double(NULL) AS {name}" for name in stat_cols)
    ).schema
    histograms = df.groupBy(*keys, count_col).agg(F.expr("count(*) AS weight"))
    return histograms.groupBy(*keys).applyInArrow(resample, schema)
