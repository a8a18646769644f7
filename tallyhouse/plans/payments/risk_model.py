"""Late-payment risk model, used to prioritize reminders for high-risk payers.

A logistic regression on channel and amount gives the baseline odds for an average payer. A per-payer effect then
adjusts the log odds based on that payer's historical residuals, shrunk towards zero for payers with few payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.text import fold_case, null_default
from tallyhouse.operators.learning import (
    Evaluation,
    fit_until_converged,
    squared_error,
    trait_encoder,
    traits,
)
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.plans.payments.reports import settled_dues
from tallyhouse.sources.scratch import stage

# Prior variance of the per-payer effect on the log-odds scale.
PAYER_VARIANCE = 1.5
REGULARIZATION = 1e-3
LOG_AMOUNT_STEP = 0.25

_FEATURE_COLUMNS = ["channel", "log_amount"]


def score_late_risk(
    payments: DataFrame, first_scored_run: dt.date
) -> tuple[DataFrame, Evaluation]:
    """Train on runs before ``first_scored_run`` and return the remaining payments' scores and their evaluation."""
    dataset = stage(
        settled_dues(payments, "run_date", "user_id", "channel").select(
            "payment_id",
            "user_id",
            (F.col("days_late") > 0).alias("is_late"),
            (F.col("run_date") < first_scored_run).alias("is_past"),
            fold_case(null_default("channel", "")).alias("channel"),
            (F.rint(F.log("amount") / LOG_AMOUNT_STEP) * LOG_AMOUNT_STEP).alias(
                "log_amount"
            ),
        )
    )
    is_train = F.col("is_past")
    label = F.col("is_late").cast("double").alias("label")
    counts = stage(
        dataset.groupBy(*_FEATURE_COLUMNS, is_train, label)
        .count()
        .withColumn("traits", traits(channel="channel"))
    )
    late_rate = (
        counts.filter(is_train)
        .agg(ratio(F.sum(F.col("label") * F.col("count")), F.sum("count")))
        .first()[0]
    )
    if late_rate is None:
        scored = dataset.withColumn("late_probability", F.lit(None).cast("double"))
    else:
        dataset = skew_aware_join(
            dataset, stage(_fit_baseline_risk(counts)), _FEATURE_COLUMNS
        )
        scored = skew_aware_join(
            dataset.filter(~is_train),
            stage(_estimate_payer_effects(dataset.filter(is_train))),
            ["user_id"],
            "left",
        )
        scored = scored.withColumn(
            "late_probability",
            _shift_log_odds(F.col("expected"), F.coalesce("shift", F.lit(0.0))),
        )

    scored = stage(
        scored.select("payment_id", "user_id", "is_late", "late_probability")
    )
    return scored, squared_error(scored, "late_probability", "is_late", late_rate)


def _fit_baseline_risk(counts: DataFrame) -> DataFrame:
    """Fit on count-weighted aggregates and return the ``expected`` late probability per channel and amount bucket."""
    train = counts.filter("is_past")
    encoders = [
        trait_encoder(train, "channel_vector"),
        VectorAssembler(
            inputCols=["channel_vector", "log_amount"], outputCol="features"
        ),
    ]
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=REGULARIZATION
    )
    model = fit_until_converged(train, encoders, regression)
    predictions = model.transform(counts.select(*_FEATURE_COLUMNS, "traits").distinct())
    return predictions.select(
        *_FEATURE_COLUMNS, vector_to_array("probability")[1].alias("expected")
    )


def _estimate_payer_effects(train: DataFrame) -> DataFrame:
    """Approximate the MAP estimate of each payer's log-odds shift with one Newton step."""
    expected = F.col("expected")
    gradient = F.sum(F.col("is_late").cast("double") - expected)
    precision = F.sum(expected * (1 - expected)) + 1 / PAYER_VARIANCE
    return (
        train.dropna(subset="user_id")
        .groupBy("user_id")
        .agg((gradient / precision).alias("shift"))
    )


def _shift_log_odds(probability: Column, shift: Column) -> Column:
    """Return the probability after adding ``shift`` to its log odds. Probabilities of 0 and 1 are unchanged."""
    log_odds = F.log(probability) - F.log(1 - probability) + shift
    return F.coalesce(1 / (1 + F.exp(-log_odds)), probability)
