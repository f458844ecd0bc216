"""Test joins to a table that is too large to broadcast but whose keys fit in a Bloom filter."""

import pytest

from cnvlake.operators.lookup import KeyScreen, Lookup
from cnvlake.session import BROADCAST_SETTING
from tests.builders import row_multiset, explain_plan

KEY_EXPR = "if(id % 101 = 0, NULL, struct(nullif(id, 70) AS number, string(id % 3) AS name)) AS key"


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bloom_filter_join_matches_broadcast_join(spark, configure, how):
    df = spark.range(4000).union(spark.range(50)).selectExpr(KEY_EXPR, "id")
    lookup = Lookup(
        spark.range(0, 5000, 10)
        .union(spark.range(30))
        .selectExpr(KEY_EXPR, "id AS value"),
        ["key"],
    )
    expected = lookup.join(df, how, "value % 7 != 1")
    configure(BROADCAST_SETTING, "4k")
    actual = lookup.join(df, how, "value % 7 != 1", may_be_skewed=False)
    assert "_word" in explain_plan(actual) and not lookup.is_small
    assert actual.dtypes == expected.dtypes and row_multiset(actual) == row_multiset(
        expected
    )


@pytest.mark.parametrize(("n_words", "most_strangers"), [(500, 0.02), (125, 0.2)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, n_words, most_strangers
):
    candidates, rejected = KeyScreen(spark.range(2000), ["id"], n_words).divide(
        spark.range(52_000)
    )
    assert rejected.where("id < 2000").isEmpty()
    assert (
        candidates.count() - 2000 == 50_000 - rejected.count() < most_strangers * 50_000
    )


@pytest.mark.parametrize(
    ("limit", "key", "how"),
    [("1k", "id", "semi"), ("8k", "int(id) AS id", "semi"), ("8k", "id", "left")],
)
def test_bloom_filter_is_skipped_when_too_large_key_types_differ_or_most_rows_match(
    spark, configure, limit, key, how
):
    configure(BROADCAST_SETTING, limit)
    joined = Lookup(spark.range(2000), ["id"]).join(
        spark.range(2000).selectExpr(key), how, may_be_skewed=False
    )
    assert "_word" not in explain_plan(joined) and joined.count() == 2000
