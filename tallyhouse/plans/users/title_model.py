"""Predict from the job title whether a company row without a department belongs to the IT segment."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_case, null_default
from tallyhouse.operators.learning import (
    HOLDOUT,
    TRAIN,
    Evaluation,
    data_split,
    fit_until_converged,
    squared_error,
)
from tallyhouse.plans.users.indicators import in_it_department
from tallyhouse.sources.scratch import stage

NUM_WORD_FEATURES = 2**15
# L2 regularization strength, relative to the loss of a single training row.
PRIOR_STRENGTH = 1.0


def score_it_segment(companies: DataFrame) -> tuple[DataFrame, Evaluation]:
    """Return the ``it_probability`` of every company row, and the squared error on holdout users.

    Fits a logistic regression on the title's hashed words, using one weighted row per title and label. The model has
    a fixed size, so scoring needs no join.
    """
    is_it = F.when(F.col("departamento") != "", in_it_department())
    df = companies.select(
        "id",
        is_it.alias("is_it"),
        data_split(is_it.isNotNull(), "usuario_id", unlabelled="score").alias(
            "data_split"
        ),
        fold_case(null_default("cargo", "")).alias("title"),
    )
    words = F.regexp_extract_all("title", F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    train_df = stage(
        df.filter(F.col("data_split") == TRAIN)
        .groupBy("title", F.col("is_it").cast("double").alias("label"))
        .count()
    )
    train_count, positive_count = train_df.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()
    if train_count:
        classifier = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=PRIOR_STRENGTH / train_count,
            standardization=False,
        )
        hashing_tf = HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_WORD_FEATURES,
            binary=True,
        )
        model = fit_until_converged(
            train_df.withColumn("words", words), [hashing_tf], classifier
        )
        df = model.transform(df.withColumn("words", words))
        probability = vector_to_array("probability")[1]
        base_rate = positive_count / train_count
    else:
        probability = F.lit(None).cast("double")
        base_rate = None

    scored = stage(
        df.select("id", "is_it", "data_split", probability.alias("it_probability"))
    )
    holdout = scored.filter(F.col("data_split") == HOLDOUT)
    return scored, squared_error(holdout, "it_probability", "is_it", base_rate)
