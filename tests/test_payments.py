"""Test runs and reruns of the payment jobs. All payments and malformed lines are synthetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.payments import delivery_checks, queries
from tallyhouse.plans.payments.file_checks import recover_payments
from tallyhouse.plans.payments.lines import HEADER, classify_lines
from tallyhouse.plans.payments.schemas import LINES
from tests.support import LandingZone, assert_same_rows, create_df, rows

FRIDAY, SATURDAY, SUNDAY, MONDAY, TUESDAY = (
    dt.date(2024, 1, day) for day in range(12, 17)
)


def make_csv_line(payment_id, amount="1.00"):
    return f"{payment_id},7,{amount},2024-01-10,2024-01-11 08:00:00,card,"


def make_lines_df(spark, lines):
    return create_df(
        spark,
        LINES.schema,
        [(1, n, 1, line) for n, line in enumerate([HEADER, *lines], start=1)],
    )


def read_stored_payments(table):
    return rows(table.read().select("run_date", "payment_id"))


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


def test_classify_lines_assigns_first_matching_reject_reason(spark):
    cases = {
        make_csv_line(1): None,
        '"007","","",,,NA,"a, ""b"""': None,
        "": "blank",
        HEADER: "repeated_header",
        make_csv_line(1) + '"open': "bad_quoting",
        make_csv_line(1, "1,00"): "field_count",
        make_csv_line("", "x"): "bad_payment_id",
        "1,-7,,,,,": "bad_user_id",
        make_csv_line(1, "1.0"): "bad_amount",
        "1,,,2023-02-29,x,,": "bad_due_date",
        "1,,,2024-02-29,2024-01-01 23:59:60,,": "bad_paid_at",
    }
    classified_df = classify_lines(make_lines_df(spark, cases)).filter("line_no > 1")
    assert dict(classified_df.select("line_text", "reason").collect()) == cases
    assert tuple(classified_df.filter("line_no = 3").first().payment) == (
        7,
        None,
        None,
        None,
        None,
        "NA",
        'a, "b"',
    )


def test_checksum_collision_does_not_mark_delivery_stale(
    spark, awkward_dir, monkeypatch
):
    expected = queries.payments_stale_deliveries(spark, awkward_dir)
    original_hash = delivery_checks._line_hash
    monkeypatch.setattr(
        delivery_checks,
        "_line_hash",
        lambda seed: original_hash(seed) if seed else F.lit(0),
    )
    assert_same_rows(queries.payments_stale_deliveries(spark, awkward_dir), expected)


def test_recovers_payments_with_multiline_memos(spark, as_if_large):
    memos = {
        n: "\n".join(
            ['say "hi"', "", "a,b"][: n % 3] + ["end"] * (1 + n % 40 // 39 * 150)
        )
        for n in range(100)
    }
    csv_text = "\n".join(
        make_csv_line(n) + '"' + memo.replace('"', '""') + '"'
        for n, memo in memos.items()
    )
    recovered_df = recover_payments(
        make_lines_df(
            spark, [*csv_text.split("\n"), make_csv_line(100) + '"never', "closed"]
        )
    )
    assert dict(recovered_df.select("payment_id", "memo").collect()) == {
        n: m for n, m in memos.items() if "\n" in m
    }
