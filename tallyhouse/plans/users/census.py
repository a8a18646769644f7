"""Profile the keys and JSON types in user records to detect schema drift in the directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.json_values import is_object, json_type
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.users.responses import extract_raw_records
from tallyhouse.sources.scratch import stage

_OCCURRENCE_COLUMNS = ["occurrences", "first_seen", "last_seen"]


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last seen times for each dotted field path and JSON type.

    Every record that is a JSON object is included, even if incomplete. Nested objects are traversed to any depth,
    with one pass per level over the remaining objects; arrays are not traversed.
    """
    raw_records = extract_raw_records(responses).withColumnRenamed("raw", "object")
    objects = raw_records.filter(is_object("object")).select(
        F.lit(None).cast("string").alias("field_path"),
        "object",
        F.lit(1).alias("occurrences"),
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
    )
    levels = []
    while not levels or not objects.isEmpty():
        levels.append(stage(_count_object_keys(objects)))
        nested = levels[-1].filter(F.isnotnull("nested"))
        objects = nested.select(
            "field_path", F.col("nested").alias("object"), *_OCCURRENCE_COLUMNS
        )
    return _aggregate_occurrences(union_all(levels), "field_path", "json_type")


def _count_object_keys(objects: DataFrame) -> DataFrame:
    """Count the objects' top-level keys. Child objects are deduplicated and returned in ``nested``."""
    fields = objects.lateralJoin(
        objects.sparkSession.tvf.variant_explode(F.col("object").outer())
    )
    typed_fields = fields.withColumns(
        {
            "field_path": F.concat_ws(".", "field_path", "key"),
            "json_type": json_type("value"),
        }
    )
    nested = F.when(F.col("json_type") == "object", F.col("value"))
    # Group by schema too, since JSON text is ambiguous: a number outside the double range serializes as a string.
    with_dedup_keys = typed_fields.withColumns(
        {"text": F.to_json(nested), "shape": F.schema_of_variant(nested)}
    )
    return _aggregate_occurrences(
        with_dedup_keys,
        "field_path",
        "json_type",
        "text",
        "shape",
        nested=F.first(nested),
    ).drop("text", "shape")


def _aggregate_occurrences(
    occurrences: DataFrame, *group_keys: str, **extra_aggregates: Column
) -> DataFrame:
    return occurrences.groupBy(*group_keys).agg(
        F.sum("occurrences").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[aggregate.alias(name) for name, aggregate in extra_aggregates.items()],
    )
