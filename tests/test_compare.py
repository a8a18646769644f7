"""Test row counts, pair counts and the block join against brute-force pairwise comparisons."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import compare
from tallyhouse.operators.compare import KeyRange, ComparisonRule
from tallyhouse.operators.pair_counts import (
    count_matching_pairs,
    count_pairs_within_tolerance,
)
from tests.support import create_df, get_physical_plan, rows, settings

SCHEMA = "id bigint, a int, b int, c string"
RULE = ComparisonRule(if_both_known=["a", "b"], null_as_empty=["c"])


def random_rows(seed):
    rng = random.Random(seed)
    values = [[1, 1, 2, 3 + seed], [None, *range(6)], [None, 0, 1], [None, "", "x"]]
    return [tuple(map(rng.choice, values)) for _ in range(300)]


def rows_match(left, right):
    non_nulls_match = all(
        None in (left[i], right[i]) or left[i] == right[i] for i in (1, 2)
    )
    return non_nulls_match and (left[3] or "") == (right[3] or "")


def same_key_pairs(source, target):
    return [
        (left, right)
        for left, right in itertools.product(source, target)
        if left[0] == right[0]
    ]


def test_counts_pairs_matching_on_non_null_values(spark, as_if_large):
    source, target = random_rows(1), random_rows(2)
    pair_counts_df = count_matching_pairs(
        compare.count_row_copies(
            create_df(spark, SCHEMA, source), create_df(spark, SCHEMA, target)
        ),
        "id",
        RULE,
    )
    expected = Counter(
        left[0]
        for left, right in same_key_pairs(source, target)
        if rows_match(left, right)
    )
    assert dict(pair_counts_df.filter("pairs > 0").collect()) == expected


def test_block_join_emits_each_differing_pair_once(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(compare, "ROWS_PER_BLOCK", 5)
    source, target = random_rows(1), random_rows(2)
    candidates_df = compare.find_mismatch_candidates(
        create_df(spark, SCHEMA, source), create_df(spark, SCHEMA, target), "id"
    )
    actual = Counter()
    for key, left, right, copies in compare.find_differing_pairs(
        candidates_df, "id", RULE
    ).collect():
        actual[(key, *left), (key, *right)] += copies
    assert actual == Counter(
        pair for pair in same_key_pairs(source, target) if not rows_match(*pair)
    )


def test_pair_counts_at_tolerance_boundary_match_direct_subtraction(spark, as_if_large):
    rng = random.Random(0)
    source, target = (
        [
            (base, base + rng.randrange(30) / 1000)
            for base in (-3, 1, 100, 59376750, 10**17)
            for _ in range(80)
        ]
        for _ in range(2)
    )
    row_counts_df = compare.count_row_copies(
        *[create_df(spark, "id bigint, x double", side) for side in (source, target)]
    )
    expected = Counter(
        left[0]
        for left, right in same_key_pairs(source, target)
        if abs(left[1] - right[1]) < 0.005
    )
    assert (
        dict(
            count_pairs_within_tolerance(row_counts_df, "id", [], "x", 0.005).collect()
        )
        == expected
    )


def test_counts_ten_billion_pairs_without_materializing_them(spark):
    hot_key_df = spark.range(100_000).select(
        F.lit(1).alias("key"), F.col("id").alias("a")
    )
    assert rows(compare.compare_keys(hot_key_df, hot_key_df, "key")) == [
        (1, 100_000, 100_000, 10**10 - 100_000, True)
    ]
    assert rows(
        count_matching_pairs(
            compare.count_row_copies(hot_key_df, hot_key_df),
            "key",
            ComparisonRule(if_both_known=["a"]),
        )
    ) == [(1, 100_000)]


def test_counts_do_not_overflow_when_equal_pairs_exceed_64_bits(spark):
    row_counts = [(1, "usual", 3 * 10**11, 3 * 10**11), (1, "edited", 0, 1)]
    row_counts_df = create_df(
        spark,
        "key int, a string, source_copies bigint, target_copies bigint",
        row_counts,
    )
    assert (
        compare.summarize_keys(row_counts_df, "key").first().unequal_pairs == 3 * 10**11
    )
    assert (
        count_matching_pairs(row_counts_df, "key", ComparisonRule(exact=["a"]))
        .first()
        .pairs
        == 9 * 10**22
    )


def test_million_identical_rows_yield_no_mismatch_candidates(spark):
    duplicates_df = spark.range(1_000_000).select(
        (F.col("id") * 0).alias("key"), F.lit("same").alias("a")
    )
    assert compare.find_mismatch_candidates(
        duplicates_df, duplicates_df, "key"
    ).isEmpty()


@pytest.mark.parametrize(
    ("bounds", "kept"),
    [
        (KeyRange(), [1, 2, 3]),
        (KeyRange(2, 3), [2, 3]),
        (KeyRange(last=1), [1]),
        (KeyRange(3, 1), []),
    ],
)
def test_key_range_is_inclusive_and_drops_null_keys(spark, bounds, kept):
    keys_df = create_df(spark, "id bigint", [(1,), (2,), (3,), (None,)])
    assert [
        key for (key,) in rows(compare.filter_key_range(keys_df, "id", bounds))
    ] == kept


def test_key_range_filter_is_pushed_down_to_scan(spark, awkward_dir):
    df = spark.read.parquet(f"{awkward_dir}/application_record_local.parquet")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            compare.count_row_copies(
                *[compare.filter_key_range(df, "id", KeyRange(n, 9)) for n in (1, 2)]
            )
        )
    assert plan.count("LessThanOrEqual(id,9)") == 2


def test_differently_typed_columns_compare_by_value(spark):
    source_df = create_df(
        spark, "id int, amount bigint, code bigint", [(1, 100, 5), (2, 100, 5)]
    )
    target_df = create_df(
        spark,
        "id bigint, amount double, code string",
        [(1, 100.0, "5"), (2, 100.0, "five")],
    )
    assert rows(
        compare.compare_keys(source_df, target_df, "id").select("id", "balanced")
    ) == [(1, True), (2, False)]
