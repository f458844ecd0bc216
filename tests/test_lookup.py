import pytest

from cnvlake.operators.lookup import HotKeys, Lookup
from cnvlake.session import BROADCAST_SETTING, broadcast_limit
from tests.builders import row_multiset, make_df, explain_plan


def make_skewed_df(spark, hot_tenths):
    """Return 30,000 rows, of which `hot_tenths` tenths have the hot key 7 and one tenth have a null key."""
    key_expr = f"CASE WHEN id % 10 < {hot_tenths} THEN 7 WHEN id % 10 < 9 THEN id END"
    return spark.range(30_000, numPartitions=8).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def lookup(spark):
    return Lookup(
        spark.range(4_000).selectExpr("int(id DIV 2) AS key", "id AS payload"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize(
    ("limit", "hot_tenths", "sign"),
    [("1m", 3, "BroadcastHashJoin"), ("1k", 6, "Union"), ("1k", 2, "_salt")],
)
def test_every_strategy_matches_plain_join(
    spark, configure, lookup, limit, hot_tenths, sign, how
):
    configure(BROADCAST_SETTING, limit)
    df = make_skewed_df(spark, hot_tenths)
    joined = lookup.join(df, how)
    assert sign in explain_plan(joined)
    assert joined.columns[:2] == df.columns
    assert row_multiset(joined) == row_multiset(
        df.join(lookup.table, "key", how), *joined.columns
    )


def test_broadcast_join_avoids_shuffle(spark, lookup):
    assert "hashpartitioning" not in explain_plan(lookup.join(make_skewed_df(spark, 3)))


def test_salting_spreads_a_hot_key_over_tasks(
    spark, lookup, no_broadcasts, small_tasks
):
    joined = lookup.join(make_skewed_df(spark, 4), "left").selectExpr(
        "key", "spark_partition_id() AS task"
    )
    assert len(row_multiset(joined.where("key = 7"), "task")) >= 4


def test_salting_spreads_a_hot_key_from_one_input_partition(
    spark, lookup, no_broadcasts, small_tasks
):
    joined = lookup.join(
        make_skewed_df(spark, 4).repartition("key"), "left"
    ).selectExpr("key", "spark_partition_id() AS task")
    assert len(row_multiset(joined.where("key = 7"), "task")) >= 4


def test_input_grouped_by_join_key_is_not_reshuffled(spark, lookup, no_broadcasts):
    joined = lookup.join(
        make_skewed_df(spark, 4).groupBy("key").count(), "left", may_be_skewed=False
    )
    assert explain_plan(joined).count("Exchange hashpartitioning") == 2


def test_uniform_distribution_has_no_hot_keys(spark):
    hot_keys = HotKeys(spark.range(30_000), ["id"])
    assert hot_keys.share == 0 and not hot_keys.would_overload


def test_size_estimate_includes_nested_strings(spark):
    nested = spark.sql(
        "SELECT 1 AS key, array(struct(repeat('x', 5000))) AS a, map('k', repeat('x', 3000)) AS m"
    )
    assert 8_000 < Lookup(nested, ["key"]).bytes < 9_000
    assert Lookup(make_df(spark, "key int", []), ["key"]).is_empty


def test_broadcast_limit_is_configurable(spark, configure):
    assert 0 < broadcast_limit(spark) <= 256 * 2**20
    configure(BROADCAST_SETTING, "3MB")
    assert broadcast_limit(spark) == 3 * 2**20
    configure(BROADCAST_SETTING, "plenty")
    with pytest.raises(ValueError, match="plenty"):
        broadcast_limit(spark)
