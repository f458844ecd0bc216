import math
import random
import statistics
from fractions import Fraction

import pytest
from cnvlake.operators.statistics import (
    mantel_haenszel,
    weighted_median,
    with_fisher_p_value,
    with_q_value,
    with_dropped_round,
)
from tests.builders import make_df


def test_weighted_median_is_exact_across_buckets(spark):
    rng = random.Random(1)
    rows = [
        (key, rng.randrange(500), rng.randrange(1, 4))
        for key in ("a", "b", None)
        for _ in range(40)
    ]
    rows += [("split", 3, 2), ("split", 400, 2), ("single", 9, 1)]
    medians = weighted_median(
        make_df(spark, "k string, v long, w long", rows),
        ["k"],
        "v",
        "w",
        bucket_width=16,
    )
    assert dict(medians.collect()) == {
        key: statistics.median(v for k, v, w in rows if k == key for _ in range(w))
        for key, _, _ in rows
    }


def test_fisher_p_value_matches_exact_arithmetic(spark):
    tables = [(3, 1, 1, 3), (0, 5, 10, 20), (5, 0, 0, 0)]
    tables += [(900, 1300, 4000, 7000), (400, 100, 600, 3000), (900, 0, 0, 900)]

    def compute_p_value(a, b, c, d):
        tail_count = sum(
            math.comb(a + c, k) * math.comb(b + d, a + b - k)
            for k in range(a, a + b + 1)
        )
        return max(float(Fraction(tail_count, math.comb(a + b + c + d, a + b))), 1e-300)

    results = with_fisher_p_value(
        make_df(spark, "a long, b long, c long, d long", tables), list("abcd")
    ).collect()
    assert {row[:4]: row.p_value for row in results} == pytest.approx(
        {t: compute_p_value(*t) for t in tables}, rel=1e-9, abs=0
    )


def test_q_values_are_monotonic_and_equal_for_tied_p_values(spark):
    p_values_df = make_df(
        spark,
        "family int, p_value double",
        [(1, 0.01), (1, 0.02), (1, 0.02), (1, 0.9), (2, 0.5)],
    )
    adjusted = (
        with_q_value(p_values_df, ["family"]).orderBy("family", "p_value").collect()
    )
    assert [row.q_value for row in adjusted] == pytest.approx(
        [0.08 / 3] * 3 + [0.9, 0.5]
    )


def test_outlier_trimming_iterates_and_retains_counts_at_threshold(spark):
    rows = [("masked", 5)] * 40 + [
        ("masked", count) for count in (1, 30, 2_000, 100_000)
    ]
    rows += [("on the limit", 1)] * 9 + [("on the limit", 11), ("alone", 3)]
    trimmed_df = with_dropped_round(
        make_df(spark, "cohort string, n long", rows), ["cohort"], "n"
    )
    assert trimmed_df.count() == len(rows)
    assert sorted(trimmed_df.where("dropped_round IS NOT NULL").collect()) == [
        ("masked", 30, 3),
        ("masked", 2_000, 2),
        ("masked", 100_000, 1),
    ]


def test_pooled_odds_ratios_match_manual_calculation(spark):
    tables = [
        ("one", 10, 5, 20, 40),
        ("one", 1, 0, 0, 0),
        ("confounded", 80, 20, 8, 2),
        ("confounded", 2, 8, 20, 80),
    ]
    tables += [
        ("no cases", 0, 4, 5, 5),
        ("no controls", 10**6, 0, 0, 10**6),
        ("everyone", 3, 3, 0, 0),
    ]
    pooled_df = mantel_haenszel(
        make_df(spark, "k string, a long, b long, c long, d long", tables), ["k"]
    )
    actual = {row.k: tuple(row[1:]) for row in pooled_df.collect()}
    std_error = math.sqrt(1 / 10 + 1 / 5 + 1 / 20 + 1 / 40)
    chi_square = 74 * 300**2 / (15 * 60 * 30 * 45)
    assert actual["one"] == pytest.approx(
        (11, 5, 4, std_error, 2 * statistics.NormalDist().cdf(-math.sqrt(chi_square)))
    )
    assert (actual["confounded"][2], actual["confounded"][4]) == pytest.approx((1, 1))
    assert actual["no cases"][2:4] == (0, None)
    assert actual["no controls"][2:] == (None, None, 1e-300)
    assert actual["everyone"] == (3, 3, None, None, None)
