"""Test the generic operators against standard windows, joins and pure Python reference implementations."""

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import bloom, ordered, reshape, skew
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.keyed import max_row_per_key, upsert_by_key
from tests.support import (
    assert_same_rows,
    compute_expected_components,
    create_df,
    get_physical_plan,
    rows,
    settings,
)

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data with tied times and many null values. A hot key and the null key each hold a third of the rows."""
    rng = random.Random(0)
    keys = [
        rng.choice(["hot", None, f"k{rng.randrange(300)}"]) for _ in range(NUM_ROWS)
    ]
    data = [
        (key, rng.choice([None, 1, 1, 2]), n, rng.choice([None, n - 900]))
        for n, key in enumerate(keys)
    ]
    return create_df(spark, "key string, time int, n bigint, value bigint", data)


def max_partition_size(df):
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def test_detects_only_hot_keys(skewed, as_if_large):
    hot_keys = skew.HotKeys.find(skewed, ["key"])
    assert rows(hot_keys.split(skewed)[1].select("key").distinct()) == [
        (None,),
        ("hot",),
    ]
    assert not skew.HotKeys.find(skewed, ["n"])


def test_fits_broadcast_accounts_for_string_length(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        assert skew.fits_broadcast(
            create_df(spark, "text string", [("short",), (None,)])
        )
        assert not skew.fits_broadcast(create_df(spark, "text string", [("x" * 3000,)]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_standard_join(spark, skewed, as_if_large, how):
    lookup_df = create_df(
        spark,
        "key string, name string",
        [("hot", "a"), ("k1", "b"), (None, "c"), ("unused", "d")],
    )
    assert_same_rows(
        skew.skew_aware_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_skew_aware_join_matches_int_and_bigint_keys(spark, skewed, as_if_large):
    lookup_df = create_df(spark, "time bigint, name string", [(1, "a"), (2**40, "b")])
    assert_same_rows(
        skew.skew_aware_join(skewed, lookup_df, ["time"], "inner"),
        skewed.join(lookup_df, "time"),
    )


def test_skew_aware_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="full"):
        skew.skew_aware_join(skewed, skewed, ["key"], "full")


def test_group_aggregates_match_window_aggregates(skewed, as_if_large):
    expected = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key", "time"))
    )
    assert_same_rows(
        skew.with_group_aggregates(skewed, ["key", "time"], {"total": F.sum("value")}),
        expected,
    )


@pytest.mark.parametrize("by", [["key"], []], ids=["grouped", "overall"])
def test_sliced_window_matches_standard_window(skewed, as_if_large, by):
    assert ordered.SlicedWindow(skewed, by, ["time", "n"]).cut_count > 5
    window = Window.partitionBy(*by).orderBy("time", "n")
    expected = skewed.select(
        "*",
        F.row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(window),
        F.sum("value").over(Window.partitionBy(*by)),
        F.lag("value").over(window),
        F.lead("value").over(window),
    )
    actual = ordered.with_window_columns(
        skewed,
        by,
        ["time", "n"],
        position=ordered.row_number(),
        so_far=ordered.running_sum("value"),
        peak=ordered.running_max("value"),
        total=ordered.group_sum("value"),
        before=ordered.lag_struct("value"),
        after=ordered.lead_struct("value"),
    )
    assert_same_rows(
        actual.withColumns(
            {"before": F.col("before.value"), "after": F.col("after.value")}
        ),
        expected,
    )


def test_hot_keys_are_spread_across_partitions(spark, skewed, as_if_large):
    lookup_df = create_df(spark, "key string, name string", [("hot", "a")])
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            max_partition_size(skewed.join(lookup_df, "key", "left")) > NUM_ROWS * 0.3
        )
        assert (
            max_partition_size(skew.skew_aware_join(skewed, lookup_df, ["key"], "left"))
            < NUM_ROWS * 0.12
        )
        assert (
            max_partition_size(
                ordered.with_window_columns(
                    skewed, ["key"], ["n"], at=ordered.row_number()
                )
            )
            < NUM_ROWS * 0.12
        )
        assert (
            max_partition_size(ordered.assign_surrogate_key(skewed, "id", ["n"]))
            < NUM_ROWS * 0.12
        )


def test_runs_are_collapsed_across_slices(spark, as_if_large):
    states = [None] * 400 + ["a"] + [None] * 3 + ["b"] * 700 + ["a", "b"] * 20
    history_df = create_df(
        spark,
        "key int, n int, state string",
        [(1, n, state) for n, state in enumerate(states)],
    )
    runs = (
        ordered.collapse_runs(history_df, ["key"], ["n"], ["state"])
        .orderBy("run_no")
        .collect()
    )
    assert [(run.state, run.run_length) for run in runs] == [
        (s, len(list(g))) for s, g in itertools.groupby(states)
    ]
    assert [run.run_no for run in runs] == list(range(1, len(runs) + 1))
    assert [run.next_run and run.next_run.n for run in runs] == [
        run.n for run in runs[1:]
    ] + [None]


def test_surrogate_keys_are_consecutive_from_offset(skewed, as_if_large):
    keyed_df = ordered.assign_surrogate_key(skewed, "id", ["n"], after=2**40)
    assert rows(keyed_df.select("n", "id")) == [
        (n, 2**40 + n + 1) for n in range(NUM_ROWS)
    ]


def test_max_row_per_key_ranks_nulls_lowest_and_strings_by_code_point(spark):
    versions_df = create_df(
        spark,
        "key int, a int, b string",
        [(1, None, "z"), (1, 0, "￮"), (1, 0, "𝒜"), (None, None, None)],
    )
    assert rows(max_row_per_key(versions_df, ["key"], ["a", "b"])) == [
        (None, None, None),
        (1, 0, "𝒜"),
    ]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target_df = create_df(spark, "id int, name string", [(1, "kept"), (2, "old")])
    batch_df = create_df(
        spark,
        "id int, name string, seq int",
        [(2, "early", 1), (2, None, 2), (3, "new", 1)],
    )
    merged_df = upsert_by_key(target_df, batch_df, ["id"], ["seq"], action="action")
    assert rows(merged_df) == [
        (1, "kept", "kept"),
        (2, None, "replaced"),
        (3, "new", "inserted"),
    ]
    assert_same_rows(
        upsert_by_key(merged_df.drop("action"), batch_df, ["id"], ["seq"]),
        merged_df.drop("action"),
    )


def test_small_upsert_does_not_shuffle_or_sort_target(spark):
    target_df = spark.range(100_000).selectExpr("id", "'old' AS name")
    merged_df = upsert_by_key(
        target_df,
        create_df(spark, "id bigint, name string", [(5, "new")]),
        ["id"],
        ["name"],
    )
    assert not re.search(r"Sort|\bExchange", get_physical_plan(merged_df))
    assert rows(merged_df.groupBy("name").count()) == [("new", 1), ("old", 99_999)]


def test_large_upsert_scans_target_once_and_sorts_each_side_once(spark, as_if_large):
    target_df = spark.range(300).selectExpr("299 - id AS id", "'old' AS name")
    batch_df = spark.range(200, 400).selectExpr("id", "'new' AS name")
    merged_df = upsert_by_key(target_df, batch_df, ["id"], ["name"], action="action")
    operator_counts = Counter(
        re.findall(r"\b(Range|Sort|\w+Join) ", get_physical_plan(merged_df))
    )
    assert operator_counts == {"Range": 1, "Sort": 2, "SortMergeJoin": 1}
    assert rows(merged_df) == [
        *[(n, "old", "kept") for n in range(200)],
        *[(n, "new", "replaced") for n in range(200, 300)],
        *[(n, "new", "inserted") for n in range(300, 400)],
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_small_and_large_upserts_handle_null_and_duplicate_keys_consistently(
    spark, broadcast_limit
):
    schema = "name string, shop int, id int"
    existing = [
        ("old", 1, 1),
        ("twice", 1, 2),
        ("twice", 1, 2),
        ("no id", 1, None),
        (None, None, None),
        ("same", 2, 1),
    ]
    incoming = [
        ("early", 1, 1, 1),
        (None, 1, 1, 2),
        ("new", 1, None, 1),
        (None, None, None, 1),
        ("same", 2, 1, 1),
    ]
    target_df = create_df(spark, schema, existing)
    batch_df = create_df(spark, f"{schema}, seq int", incoming)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        merged_df = upsert_by_key(
            target_df, batch_df, ["shop", "id"], ["seq"], action="action"
        )
        assert merged_df.columns == ["name", "shop", "id", "action"]
        assert rows(merged_df) == [
            (None, None, None, "inserted"),
            (None, None, None, "kept"),
            (None, 1, 1, "replaced"),
            ("new", 1, None, "inserted"),
            ("no id", 1, None, "kept"),
            ("same", 2, 1, "replaced"),
            ("twice", 1, 2, "kept"),
            ("twice", 1, 2, "kept"),
        ]


def test_repeat_rows_spreads_large_counts_across_partitions(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 10)
    counts = [0, 1, 10, 11, 2005]
    repeated_df = reshape.repeat_rows(
        create_df(spark, "copies bigint", [(count,) for count in counts]), "copies"
    )
    assert rows(repeated_df) == [
        (count, copy + 1) for count in counts for copy in range(count)
    ]
    assert max_partition_size(repeated_df) < 600


def test_compute_once_does_not_duplicate_expression_in_plan(spark):
    hashed_df = reshape.compute_once(
        spark.range(9), digest=F.sha1(F.col("id").cast("string"))
    )
    assert (
        get_physical_plan(hashed_df.filter("digest > 'a' AND digest < 'c'")).count(
            "sha1("
        )
        == 1
    )


@pytest.mark.parametrize("shape", ["chain", "hub", "random"])
def test_connected_components_match_reference(spark, as_if_large, shape):
    rng = random.Random(3)
    nodes = rng.sample(range(-200, 200), 300)
    edges = {
        "chain": list(itertools.pairwise(nodes)),
        "hub": [(node, max(nodes)) for node in nodes],
        "random": [(rng.choice(nodes), rng.choice(nodes)) for _ in range(200)],
    }[shape]
    expected = [
        (node, root)
        for node, root in compute_expected_components(nodes, edges).items()
        if node != root
    ]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges), "a", "b"),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_bloom_filter_has_few_false_positives_and_no_false_negatives(
    spark, broadcast_limit
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        bloom_df = bloom.build_bloom_filter(spark.range(0, 100_000, 2), "id")
        absent_counts = dict(
            bloom.count_absent_keys(
                spark.range(100_000).union(spark.range(100_000)), "id", bloom_df
            ).collect()
        )
    assert bloom_df.count() * 8 * len(bloom.WORD_COLUMNS) < 50_000 * 3
    assert all(key % 2 == 1 and count == 2 for key, count in absent_counts.items())
    assert len(absent_counts) > 50_000 * 0.999
