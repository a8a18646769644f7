"""Test that approximate queries stay within their documented error bounds."""

import bisect
import math

import pytest

from tallyhouse.plans.payments import queries as payments
from tallyhouse.plans.payments.payer_sketches import (
    estimate_payers,
    store_daily_sketches,
)
from tallyhouse.plans.payments.schemas import PRODUCTION
from tallyhouse.plans.reconciliation import queries as reconciliation
from tallyhouse.plans.reconciliation.screening import (
    estimate_overlap,
    write_overlap_sketches,
)
from tests.support import assert_same_rows, connect_duckdb

SIDES_SQL = """(
    SELECT 'local' AS side, * FROM application_record_local UNION ALL SELECT 'gcp', * FROM application_record_gcp
)"""
KEY_COMPARISON_SQL = f"""
    SELECT id, count(*) FILTER (side = 'local') AS l, count(*) FILTER (side = 'gcp') AS g,
           CASE WHEN g = 0 THEN 'AUSENTE_GCP' WHEN l = 0 THEN 'AUSENTE_LOCAL'
                WHEN count(DISTINCT row(*COLUMNS(* EXCLUDE (side)))) > 1 THEN 'DIVERGENCIA_VALORES' ELSE 'OK' END
    FROM {SIDES_SQL} WHERE id IS NOT NULL GROUP BY id ORDER BY id
"""


@pytest.fixture(params=["largest_sample", "awkward_dir", "empty_dir"])
def data_dir(request):
    if request.param == "largest_sample":
        return str(request.getfixturevalue("sample_data") / "sf0.1")
    return request.getfixturevalue(request.param)


def test_distinct_payer_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = connect_duckdb(data_dir).sql("""
        SELECT grain, CASE grain WHEN 'day' THEN run_date WHEN 'month' THEN date_trunc('month', run_date)::DATE END,
               count(*), count(DISTINCT user_id)
        FROM payments, unnest(['day', 'month', 'all']) grains(grain) WHERE user_id IS NOT NULL GROUP BY ALL
    """)
    expected = {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact_counts.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in payments.distinct_payers_approx(spark, data_dir).collect()
    } == expected


def test_daily_sketches_can_be_stored_in_overlapping_batches(spark, store, awkward_dir):
    payments_df = PRODUCTION.scan(spark, awkward_dir)
    store_daily_sketches(payments_df.filter("run_date < '2024-03-01'"), store)
    sketches = store_daily_sketches(
        payments_df.filter("run_date > '2024-02-15'"), store
    )
    assert_same_rows(
        estimate_payers(sketches.read()),
        payments.distinct_payers_approx(spark, awkward_dir),
    )


def test_income_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT side, name_income_type, list(amt_income_total)
        FROM {SIDES_SQL} WHERE amt_income_total IS NOT NULL GROUP BY ALL
    """)

    def sort_key(value):
        return (1, 0) if math.isnan(value) else (0, value)

    incomes = {
        (side, income_type): sorted(map(sort_key, values))
        for side, income_type, values in groups.fetchall()
    }
    actual = reconciliation.income_quantiles_approx(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*group, pct) for group in incomes for pct in (1, 25, 50, 75, 99)
    }
    for side, income_type, pct, size, income in actual:
        values, tolerance = incomes[side, income_type], 0.005 * size + 1
        min_rank = bisect.bisect_left(values, sort_key(income)) + 1
        max_rank = bisect.bisect_right(values, sort_key(income))
        assert size == len(values)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= size * pct / 100 <= max_rank + tolerance


def assert_intersection_estimate(estimate, local_count, gcp_count, union_count):
    assert estimate[:3] == pytest.approx(
        (local_count, gcp_count, union_count), rel=0.01, abs=2
    )
    assert estimate[3] == pytest.approx(
        local_count + gcp_count - union_count, abs=max(4, 0.02 * union_count)
    )


def test_overlap_estimates_are_within_error_bounds(spark, data_dir):
    actual = {
        row[0]: row[1:]
        for row in reconciliation.snapshot_overlap_approx(spark, data_dir).collect()
    }
    sql_by_subject = {
        "ids": f"id FROM {SIDES_SQL} WHERE id IS NOT NULL",
        "rows": f"* EXCLUDE (side) FROM {SIDES_SQL} WHERE true",
    }
    assert actual.keys() == sql_by_subject.keys()
    for subject, sql in sql_by_subject.items():
        count_queries = [
            f"SELECT count(*) FROM (SELECT DISTINCT {sql} AND side LIKE '{s}')"
            for s in ("local", "gcp", "%")
        ]
        assert_intersection_estimate(
            actual[subject],
            *[
                connect_duckdb(data_dir).sql(query).fetchall()[0][0]
                for query in count_queries
            ],
        )


def test_overlap_estimates_stay_accurate_at_sketch_capacity(spark, store):
    sides = {"local": spark.range(3_000_000), "gcp": spark.range(2_000_000, 4_500_000)}
    sketches = [write_overlap_sketches(df, side, store) for side, df in sides.items()]
    for row in estimate_overlap(*sketches).collect():
        assert_intersection_estimate(row[1:], 3_000_000, 2_500_000, 4_500_000)


def test_screening_has_no_false_positives_and_few_false_negatives(spark, data_dir):
    actual = {
        tuple(row)
        for row in reconciliation.missing_ids_approx(spark, data_dir).collect()
    }
    exact_rows = connect_duckdb(data_dir).sql(KEY_COMPARISON_SQL).fetchall()
    missing = {
        (status, key, local + gcp)
        for key, local, gcp, status in exact_rows
        if not (local and gcp)
    }
    assert actual <= missing
    assert len(missing - actual) <= max(3, 0.005 * len(missing))


def test_audit_uniformly_samples_ten_percent_of_ids_with_exact_statuses(
    spark, data_dir
):
    actual = {
        tuple(row)
        for row in reconciliation.reconcile_sample_audit(spark, data_dir).collect()
    }
    exact_rows = connect_duckdb(data_dir).sql(KEY_COMPARISON_SQL).fetchall()
    assert actual <= set(exact_rows)
    by_status = [
        [row for row in exact_rows if row[3] == status]
        for status in {row[3] for row in exact_rows}
    ]
    for group in [exact_rows, exact_rows[: len(exact_rows) // 2], *by_status]:
        assert len(actual.intersection(group)) == pytest.approx(
            len(group) / 10, abs=1.5 * math.sqrt(len(group)) + 1
        )
