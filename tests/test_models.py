"""Test that the models outperform their baselines on holdout data, avoid label leakage and handle edge cases."""

import datetime as dt
import math
import statistics
from importlib import resources

import pytest
from pyspark.sql import functions as F
from tallyhouse.plans.payments.queries import FIRST_SCORED_RUN
from tallyhouse.plans.payments.risk_model import score_late_risk
from tallyhouse.plans.payments.schemas import PRODUCTION
from tallyhouse.plans.users.schemas import COMPANIES
from tallyhouse.plans.users.title_model import score_it_segment
from tests.support import assert_same_rows, connect_duckdb, create_df, rows

EDGE_CASE_CUTOFF = dt.date(2024, 3, 1)
PAYMENTS_DUE_SQL = f"""
    WITH {resources.files("tallyhouse.plans.payments").joinpath("sql/_latest.sql").read_text()}
    SELECT payment_id, user_id, days_late > 0, run_date FROM dues
"""
MATCHED_INCOMES_SQL = """
    SELECT id, l.amt_income_total, g.amt_income_total, l.amt_income_total = g.amt_income_total
    FROM application_record_local l JOIN application_record_gcp g USING (id)
    QUALIFY count(*) OVER (PARTITION BY id) = 1 AND l.amt_income_total > 0 AND g.amt_income_total > 0
"""


def brier_score(labels, probabilities):
    return statistics.fmean(
        (label - probability) ** 2 for label, probability in zip(labels, probabilities)
    )


def test_title_model_outperforms_baseline(spark, sample_dir):
    scored_df, evaluation = score_it_segment(COMPANIES.scan(spark, sample_dir))
    base_rate = statistics.fmean(
        row.is_it for row in scored_df.filter("data_split = 'train'").collect()
    )
    labels, probabilities = zip(
        *scored_df.filter("data_split = 'holdout'")
        .select("is_it", "it_probability")
        .collect()
    )
    assert evaluation.rows == len(labels) >= 500
    assert evaluation.model == pytest.approx(brier_score(labels, probabilities))
    assert evaluation.baseline == pytest.approx(
        brier_score(labels, [base_rate] * len(labels))
    )
    assert evaluation.model <= 0.65 * evaluation.baseline


def test_title_model_ignores_case_and_does_not_leak_holdout_labels(spark):
    data = [
        (1, 1, "Engineer", "IT"),
        (2, 2, "Clerk", "Sales"),
        (3, 3, "ENGINEER", ""),
        (4, 4, None, None),
    ]
    data += [
        (5, 4, "", None),
        (6, 4, "Astronaut", None),
        *[(n, -5, "Astronaut", "Audit") for n in range(7, 50)],
    ]
    scored_df, _ = score_it_segment(
        create_df(
            spark, "id int, usuario_id int, cargo string, departamento string", data
        )
    )
    engineer, clerk, uppercase, null_title, blank, unseen, holdout, *_ = (
        scored_df.orderBy("id").collect()
    )
    assert [row[1:3] for row in (engineer, uppercase, holdout)] == [
        (True, "train"),
        (None, "score"),
        (True, "holdout"),
    ]
    assert (
        uppercase.it_probability
        == engineer.it_probability
        > unseen.it_probability
        > clerk.it_probability
    )
    assert null_title.it_probability == blank.it_probability == unseen.it_probability


@pytest.mark.parametrize(
    ("department", "probability"), [("IT", 1.0), ("Sales", 0.0), (None, None)]
)
def test_title_model_handles_single_class_or_empty_training_set(
    spark, department, probability
):
    scored_df, _ = score_it_segment(
        create_df(spark, COMPANIES.schema, [(1, 1, None, None, department)])
    )
    assert scored_df.first().it_probability == probability


def test_risk_model_outperforms_baseline(spark, sample_dir):
    scored_df, evaluation = score_late_risk(
        PRODUCTION.scan(spark, sample_dir), FIRST_SCORED_RUN
    )
    payments_due = connect_duckdb(sample_dir).sql(PAYMENTS_DUE_SQL).fetchall()
    assert_same_rows(
        scored_df.drop("late_probability"),
        [row[:3] for row in payments_due if row[3] >= FIRST_SCORED_RUN],
    )

    base_rate = statistics.fmean(
        row[2] for row in payments_due if row[3] < FIRST_SCORED_RUN
    )
    labels, probabilities = zip(
        *scored_df.select("is_late", "late_probability").collect()
    )
    assert evaluation.rows == len(labels) >= 1000
    assert evaluation.model == pytest.approx(brier_score(labels, probabilities))
    assert evaluation.baseline == pytest.approx(
        brier_score(labels, [base_rate] * len(labels))
    )
    assert evaluation.model <= 0.9 * evaluation.baseline


def test_risk_model_does_not_leak_labels_from_scored_payments(
    spark, awkward_dir, as_if_large
):
    payments_df = PRODUCTION.scan(spark, awkward_dir)
    offset_days = F.when(F.col("run_date") >= EDGE_CASE_CUTOFF, 1000).otherwise(0)
    original_df, _ = score_late_risk(payments_df, EDGE_CASE_CUTOFF)
    never_late_df, _ = score_late_risk(
        payments_df.withColumn("due_date", F.date_add("due_date", offset_days)),
        EDGE_CASE_CUTOFF,
    )
    risks = dict(original_df.select("payment_id", "late_probability").collect())
    assert dict(
        never_late_df.select("payment_id", "late_probability").collect()
    ) == pytest.approx(risks)
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert not original_df.filter("user_id IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("kept", "risk"),
    [
        ("paid_at::date > due_date", 1.0),
        ("paid_at::date <= due_date", 0.0),
        ("false", None),
    ],
)
def test_risk_model_handles_single_class_or_empty_training_set(
    spark, awkward_dir, kept, risk
):
    payments_df = PRODUCTION.scan(spark, awkward_dir).filter(
        f"run_date >= '{EDGE_CASE_CUTOFF}' OR {kept}"
    )
    scored_df, _ = score_late_risk(payments_df, EDGE_CASE_CUTOFF)
    assert rows(scored_df.select("late_probability").distinct()) == [(risk,)]
