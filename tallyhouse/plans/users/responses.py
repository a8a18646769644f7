"""Parse and validate raw API responses, each a JSON object with an array of nested records under ``users``.

A response is accepted or rejected as a whole. Each body is parsed once and validated within its own row, so no
shuffle is required.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import json_values
from tallyhouse.functions.json_values import INTEGER_TYPE, NULL_TYPE, STRING_TYPE
from tallyhouse.functions.text import full_name
from tallyhouse.operators.reshape import compute_once
from tallyhouse.plans.users.schemas import LOAD_ORDER

FIRST_ERROR_STATUS = 400
ACCEPTED = "accepted"
RECORDS_PATH = f"{json_values.DOCUMENT_PATH}.users"

# Required user and company keys, with their JSON types. All values except the id are nullable.
USER_FIELDS = {
    "id": INTEGER_TYPE,
    "firstName": STRING_TYPE,
    "lastName": STRING_TYPE,
    "email": STRING_TYPE,
    "age": INTEGER_TYPE,
    "gender": STRING_TYPE,
    "phone": STRING_TYPE,
}
COMPANY_FIELDS = {"name": STRING_TYPE, "title": STRING_TYPE, "department": STRING_TYPE}

_COMPANY_FIELDS_DDL = ", ".join(f"{key}: variant" for key in COMPANY_FIELDS)
_USER_FIELDS_DDL = ", ".join(f"{key}: variant" for key in USER_FIELDS)
RECORD_SCHEMA = f"struct<{_USER_FIELDS_DDL}, company: struct<{_COMPANY_FIELDS_DDL}>>"


def parse_envelopes(responses: DataFrame, element_type: str = "variant") -> DataFrame:
    """Parse each response into its array ``elements``, or report the failure reason in ``fault``.

    A missing or null ``users`` key is not an error and yields an empty array. A body that exceeds the parser's limits
    may still be valid, so it fails the job with the response ID instead of being marked as malformed.
    """
    status = F.col("http_status")
    parsed_body = F.col("sealed")
    # JSON allows duplicate keys; the last value is used. Spark reads this setting only at execution time.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = compute_once(
        responses,
        sealed=F.when(
            status < FIRST_ERROR_STATUS, json_values.parse_with_checksum("body")
        ),
    )
    limit_error = F.raise_error(
        F.format_string(
            "response %s is beyond the limits of the JSON parser", "response_id"
        )
    )
    is_single_object = json_values.is_single_document(
        parsed_body, "body"
    ) & json_values.is_object(parsed_body, json_values.DOCUMENT_PATH)
    exceeds_limits = (
        (status < FIRST_ERROR_STATUS)
        & parsed_body.isNull()
        & json_values.exceeds_parser_limits("body")
    )
    is_single_object = F.when(exceeds_limits, limit_error).otherwise(is_single_object)
    envelopes = compute_once(
        parsed,
        one_object=is_single_object,
        array=F.try_variant_get(parsed_body, RECORDS_PATH, f"array<{element_type}>"),
    )
    has_users_value = (
        F.schema_of_variant(F.try_variant_get(parsed_body, RECORDS_PATH, "variant"))
        != NULL_TYPE
    )
    error_code = (
        F.when(status.isNull(), "no_response")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(~F.col("one_object"), "bad_json")
        .when(F.isnull("array") & has_users_value, "bad_envelope")
    )
    elements = F.when(error_code.isNull(), F.coalesce("array", F.array()))
    return envelopes.select(
        "response_id",
        "fetched_at",
        error_code.alias("fault"),
        elements.alias("elements"),
    )


def extract_raw_records(responses: DataFrame) -> DataFrame:
    """Explode each parsed array into one row per element, valid or not, in the variant column ``raw``."""
    element = F.posexplode("elements").alias("record_pos", "raw")
    return parse_envelopes(responses).select("response_id", "fetched_at", element)


def _get_required_values(record: Column) -> dict[str, tuple[Column, list[str]]]:
    """Map each required field path to its value in a ``RECORD_SCHEMA`` struct and its allowed JSON types."""
    user_values = {
        key: (record[key], [dtype] if key == "id" else [dtype, NULL_TYPE])
        for key, dtype in USER_FIELDS.items()
    }
    company = record["company"]
    return user_values | {
        f"company.{key}": (company[key], [dtype, NULL_TYPE])
        for key, dtype in COMPANY_FIELDS.items()
    }


def _is_incomplete(record: Column) -> Column:
    type_checks = [
        F.schema_of_variant(value).isin(types)
        for value, types in _get_required_values(record).values()
    ]
    return ~reduce(operator.and_, type_checks).eqNullSafe(True)


def _flatten_record(record: Column) -> Column:
    """Flatten a valid record and its company into a struct with the target tables' column names."""
    company = record["company"]
    return F.struct(
        record["id"].try_cast("bigint").alias("id"),
        full_name(
            record["firstName"].cast("string"), record["lastName"].cast("string")
        ).alias("nome"),
        record["email"].cast("string").alias("email"),
        record["age"].try_cast("bigint").alias("idade"),
        record["gender"].cast("string").alias("genero"),
        record["phone"].cast("string").alias("telefone"),
        company["name"].cast("string").alias("nome_empresa"),
        company["title"].cast("string").alias("cargo"),
        company["department"].cast("string").alias("departamento"),
    )


def _with_bad_record_count(responses: DataFrame) -> DataFrame:
    envelopes = parse_envelopes(responses, RECORD_SCHEMA)
    return compute_once(
        envelopes,
        bad_records=F.array_size(F.filter("elements", _is_incomplete)).cast("bigint"),
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its ``outcome``, ``records`` and ``bad_records`` counts, and ``rows``.

    Only accepted responses have rows. The counts are null if the body cannot be parsed into an array.
    """
    is_accepted = F.col("bad_records") == 0
    return _with_bad_record_count(responses).select(
        "response_id",
        "fetched_at",
        F.coalesce(
            "fault", F.when(is_accepted, ACCEPTED).otherwise("bad_record")
        ).alias("outcome"),
        F.array_size("elements").cast("bigint").alias("records"),
        "bad_records",
        F.when(is_accepted, F.transform("elements", _flatten_record)).alias("rows"),
    )


def explode_validated_records(validated: DataFrame) -> DataFrame:
    """Explode the output of ``validate_responses`` into one row per accepted record, with the load order columns."""
    return validated.select(
        "*", F.posexplode("rows").alias("record_pos", "row")
    ).select(*LOAD_ORDER, "row.*")


def extract_accepted_records(responses: DataFrame) -> DataFrame:
    """Like ``explode_validated_records``, but takes raw responses. Only fields used downstream are converted."""
    accepted = _with_bad_record_count(responses).filter(F.col("bad_records") == 0)
    records = accepted.select(
        "*", F.posexplode("elements").alias("record_pos", "record")
    )
    return records.withColumn("row", _flatten_record(F.col("record"))).select(
        *LOAD_ORDER, "row.*"
    )


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return the validation outcome and record counts for each response."""
    return validate_responses(responses).select(
        "response_id", "outcome", "records", "bad_records"
    )


def check_required_fields(responses: DataFrame) -> DataFrame:
    """Return one row per required field that fails validation: ``absent``, ``null_value`` or ``wrong_type``.

    A non-object element is reported once, as ``record``. If ``company`` is not an object, its fields are not checked.
    """
    records = compute_once(
        extract_raw_records(responses), record=F.col("raw").try_cast(RECORD_SCHEMA)
    )
    record = F.col("record")
    has_company = record["company"].isNotNull()

    def classify_error(value: Column) -> Column:
        return (
            F.when(value.isNull(), "absent")
            .when(F.is_variant_null(value), "null_value")
            .otherwise("wrong_type")
        )

    errors = {
        "record": F.when(record.isNull(), "wrong_type"),
        "company": F.when(
            record.isNotNull() & ~has_company,
            classify_error(F.try_variant_get("raw", "$.company", "variant")),
        ),
    }
    for path, (value, types) in _get_required_values(record).items():
        has_parent = has_company if "." in path else record.isNotNull()
        errors[path] = F.when(
            has_parent & (value.isNull() | ~F.schema_of_variant(value).isin(types)),
            classify_error(value),
        )
    error_map = F.create_map(
        *[column for path, error in errors.items() for column in (F.lit(path), error)]
    )
    return records.select(
        "response_id", "record_pos", F.explode(error_map).alias("field_path", "problem")
    ).dropna()
