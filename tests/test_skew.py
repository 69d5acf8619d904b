"""Test that skew-aware plans match plain windows and joins and spread hot keys across partitions."""

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake.skew.groups import SkewAwareGroups
from sensorlake.skew.hot_keys import hot_key_predicate
from sensorlake.skew.joins import (
    BROADCAST_BYTES_SETTING,
    fan_out_responses,
    lookup_join,
)
from sensorlake.skew.neighbours import self_join_across_owners
from sensorlake.skew.ordering import with_row_index, with_row_index_by_key
from sensorlake.skew.quantiles import (
    distribution,
    distribution_near_quantile,
    median,
    quantile,
)
from tests.support import (
    assert_rows,
    get_physical_plan,
    count_rows_shuffled,
    settings,
    values,
)

NUM_ROWS = 300_000
STATIC_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    BROADCAST_BYTES_SETTING: "10000",
}


def make_skewed_df(spark, value):
    """Build a DataFrame with a third of its rows under key 0 and ten rows under each other key."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 20_000 + 1)
    return spark.range(0, NUM_ROWS, 1, 16).select(
        key.alias("key"), value.alias("value")
    )


def max_partition_fraction(df):
    counts = [
        count
        for (count,) in values(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(counts) / sum(counts)


def built_in_quantile(percent):
    return F.expr(f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY value)")


def test_only_skewed_key_is_detected_as_hot(spark):
    df = make_skewed_df(spark, F.col("id"))
    assert values(
        df.where(hot_key_predicate(df, ["key"])).select("key").distinct()
    ) == [(0,)]
    assert hot_key_predicate(df, ["value"]) is None


@pytest.mark.parametrize("value", ["id", "5"], ids=["distinct values", "copies"])
def test_hot_key_window_is_spread_across_partitions(spark, value):
    with settings(spark, STATIC_SHUFFLE_CONF):
        groups = SkewAwareGroups.of(
            make_skewed_df(spark, F.expr(value)), ["key"]
        ).order_by("value")
        numbered_df = (
            groups.with_previous("value").with_running_totals(number=F.lit(1)).rows()
        )
        assert (
            max_partition_fraction(numbered_df.where("number > 0 AND prev.value >= 0"))
            < 0.1
        )
        aggregates = F.count_distinct("number"), F.max("number"), F.count("prev")
        hot_key_stats = numbered_df.where("key = 0").agg(*aggregates)
        assert values(hot_key_stats) == [
            (NUM_ROWS // 3, NUM_ROWS // 3, NUM_ROWS // 3 - 1)
        ]


def test_hot_key_join_is_spread_across_partitions(spark):
    df = make_skewed_df(spark, F.lit(5))
    with settings(spark, STATIC_SHUFFLE_CONF):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        assert "Broadcast" not in get_physical_plan(joined_df)
        assert max_partition_fraction(joined_df) < 0.1


def test_hot_key_from_single_input_partition_is_spread_across_partitions(
    spark, tmp_path
):
    make_skewed_df(spark, F.col("id")).coalesce(1).write.parquet(
        str(tmp_path / "one-file")
    )
    df = spark.read.parquet(str(tmp_path / "one-file"))
    assert max_partition_fraction(df) == 1
    with settings(spark, STATIC_SHUFFLE_CONF):
        assert (
            max_partition_fraction(lookup_join(df, df.groupBy("key").count(), ["key"]))
            < 0.1
        )


@pytest.mark.parametrize(
    ("content", "is_broadcast"),
    [
        ("'short'", True),
        ("repeat('long', 1000)", False),
        ("struct(array_repeat(id, 1000))", False),
    ],
)
def test_lookup_broadcast_depends_on_byte_size_not_row_count(
    spark, content, is_broadcast
):
    lookup_df = spark.range(5).withColumn("content", F.expr(content))
    with settings(spark, STATIC_SHUFFLE_CONF):
        plan = get_physical_plan(lookup_join(spark.range(100), lookup_df, ["id"]))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_hot_response_fan_out_is_spread_across_partitions(spark):
    requests_df = (
        make_skewed_df(spark, F.col("id"))
        .toDF("key", "request_id")
        .withColumn("row_limit", F.lit(2))
    )
    responses_df = spark.range(3).selectExpr("0L AS key", "id + 1 AS rank")
    with settings(spark, STATIC_SHUFFLE_CONF):
        fanned_out_df = fan_out_responses(
            requests_df, responses_df.checkpoint(), "key", "rank"
        )
        assert fanned_out_df.count() == 2 * NUM_ROWS // 3
        assert max_partition_fraction(fanned_out_df) < 0.1


def test_small_fan_out_does_not_shuffle_response_per_request(spark):
    requests_df = spark.range(20).selectExpr(
        "0L AS key", "id AS request_id", "1000 AS row_limit"
    )
    responses_df = spark.range(1000).selectExpr("0L AS key", "id + 1 AS rank")
    with settings(spark, STATIC_SHUFFLE_CONF):
        fanned_out_df = fan_out_responses(
            requests_df.checkpoint(), responses_df.checkpoint(), "key", "rank"
        )
        assert count_rows_shuffled(spark, fanned_out_df.count) < 3 * 1000
        assert fanned_out_df.count() == 20 * 1000


def test_self_join_skips_pairs_within_largest_owner(spark):
    # A plain self-join would have to evaluate 90 billion pairs.
    df = spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        "*", "0 AS key", "id > 0 AS owner", "true AS all"
    )
    with settings(spark, STATIC_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": "8"}):
        pairs_df = self_join_across_owners(
            df, "key", owner="owner", seeking="all"
        ).checkpoint()
    assert pairs_df.count() == 2 * (NUM_ROWS - 1)
    assert max_partition_fraction(pairs_df) < 0.3


def test_self_join_across_owners_matches_plain_join(spark, either_plan, monkeypatch):
    monkeypatch.setattr("sensorlake.skew.neighbours.BLOCK_ROWS", 40)
    df = spark.range(0, 1500, 1, 3).selectExpr(
        "id",
        "if(id < 1400, 0, id % 7) AS key",
        "if(id % 50 < 4, nullif(id % 50, 0), 9) AS owner",
        "id % 3 > 0 AS seeking",
    )
    join_condition = F.expr(
        "a.key = b.key AND a.seeking AND a.owner IS DISTINCT FROM b.owner"
    )
    expected_df = df.alias("a").join(df.alias("b"), join_condition)
    pairs_df = self_join_across_owners(df, "key", owner="owner", seeking="seeking")
    id_cols = F.col("a.id").alias("first"), F.col("b.id").alias("second")
    assert values(pairs_df.select(*id_cols)) == values(expected_df.select(*id_cols))


@hypothesis_settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 1, 1, 2, 3]), st.none() | st.integers(0, 6)
        ),
        min_size=20,
    )
)
def test_skew_aware_windows_match_plain_windows(spark, hot_keys, pairs):
    df = spark.createDataFrame(pairs, "key bigint, value bigint").checkpoint()
    ordered_window = Window.partitionBy("key").orderBy("value")
    cumulative_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    expected_df = df.select(
        "*",
        F.lag("value").over(ordered_window),
        F.row_number().over(ordered_window),
        F.coalesce(F.sum("value").over(cumulative_window), F.lit(0)),
        F.max("value").over(Window.partitionBy("key")),
    )
    actual_df = (
        SkewAwareGroups.of(df, ["key"])
        .order_by("value")
        .with_previous("value")
        .with_running_totals(number=F.lit(1), total=F.col("value"))
        .with_aggregates(top=F.max("value"))
        .with_columns(before=F.col("prev.value"))
        .rows()
    )
    assert values(
        actual_df, "key", "value", "before", "number", "total", "top"
    ) == values(expected_df)

    quantiles = {"median": median("value"), "p85": quantile("value", 85)}
    non_null_groups = df.dropna(subset="value").groupBy("key")
    assert_rows(
        values(distribution(df, ["key"], "value").agg(**quantiles)),
        values(non_null_groups.agg(F.median("value"), built_in_quantile(85))),
    )


def test_bucketed_quantiles_match_built_in_quantiles(spark, either_plan):
    groups = {
        "middle values far apart": [-1e300, -5.0, 7.0, 1e300],
        "all in one bucket": [1000 + step / 64 for step in range(40)],
        "around zero": [-0.004, -0.0, 0.0, 0.0, 0.003, None],
        "spread out": [1.07**step - 30 for step in range(201)] * 2,
        "single": [3.5],
    }
    pairs = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    df = spark.createDataFrame(pairs, "key string, value double").checkpoint()
    median_df = distribution_near_quantile(df, ["key"], "value", 50).agg(
        found=median("value")
    )
    p95_df = distribution_near_quantile(df, ["key"], "value", 95).agg(
        found=quantile("value", 95)
    )
    assert_rows(values(median_df), values(df.groupBy("key").agg(F.median("value"))))
    assert_rows(values(p95_df), values(df.groupBy("key").agg(built_in_quantile(95))))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_plan, how):
    df = spark.range(0, 60, 1, 5).select(
        F.nullif(F.col("id") % 5, F.lit(4)).alias("key"), "id"
    )
    lookup_df = spark.range(6).select(
        (F.col("id") % 3 + 1).alias("key"), F.col("id").alias("found")
    )
    assert values(lookup_join(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_row_index_is_dense_and_follows_sort_order(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("nullif(id * 7 % 11, 3) AS value")
    indexed_rows = values(with_row_index(df, ["value"], "index"), "index", "value")
    assert indexed_rows == [(index, value) for index, (value,) in enumerate(values(df))]


@pytest.mark.parametrize("tasks", [1, 5, 32])
def test_row_index_by_key_does_not_materialize_rows(spark, tasks):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "nullif(id % 11, 3) + 9007199254740993 AS whole",
        "element_at(array(NULL, -0D, 0D, 0.1D, double('inf')), int(id % 5) + 1) AS real",
        "id % 7 AS tie",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        indexed_df = with_row_index_by_key(df, ["whole", "real"], ["tie"], "index")
    assert "parquet" not in get_physical_plan(indexed_df)
    expected = [(index, *row) for index, row in enumerate(values(df))]
    assert values(indexed_df, "index", *df.columns) == expected
    filtered_sum_df = indexed_df.where("tie = 3").groupBy("tie").agg(F.sum("index"))
    assert values(filtered_sum_df) == [
        (3, sum(row[0] for row in expected if row[-1] == 3))
    ]


def test_row_index_by_key_spreads_hot_key_across_partitions(spark, hot_keys):
    df = spark.range(0, 5000, 1, 7).selectExpr("greatest(id, 2500) AS key", "id")
    indexed_df = with_row_index_by_key(df, ["key"], ["id"], "index")
    assert values(indexed_df, "index", "id") == [
        (index, index) for index in range(5000)
    ]
    partition_sizes = values(
        indexed_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (2500,)


def test_order_dependent_operations_require_order_by(spark):
    with pytest.raises(ValueError, match="order_by"):
        SkewAwareGroups.of(spark.range(3), ["id"]).with_previous("id")
