"""Tests for column expressions. The malformed CSV and JSON inputs are synthetic."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import csv_fields, evidence, json_values, numbers, text
from tests.support import create_df


def evaluate_expression(spark, data_type, values, expression):
    """Evaluate ``expression`` with ``values`` in column ``x`` and return the results in input order."""
    input_df = create_df(spark, f"n int, x {data_type}", enumerate(values))
    return [row[1] for row in input_df.select("n", expression).orderBy("n").collect()]


def assert_evaluates_to(spark, data_type, expression, cases):
    assert evaluate_expression(spark, data_type, cases, expression) == list(
        cases.values()
    )


def test_case_is_folded_for_ascii_letters_only(spark):
    assert_evaluates_to(
        spark, "string", text.fold_case("x"), {"ÉTÉ It": "ÉtÉ it", "İ": "İ", None: None}
    )


def test_contains_any_matches_substrings_and_contains_word_matches_whole_words(spark):
    substring_cases = {
        "Security": True,
        "IT/Telecom": True,
        "it2": True,
        "éit": True,
        "İT": False,
        None: None,
    }
    assert_evaluates_to(
        spark,
        "string",
        text.contains_any("x", ["it", "c++"]),
        substring_cases | {"C++": True, "cc": False},
    )
    assert_evaluates_to(
        spark,
        "string",
        text.contains_word("x", ["it"]),
        substring_cases | {"Security": False, "it2": False},
    )


def test_equals_ignoring_case_does_not_trim_whitespace(spark):
    cases = {"FeMale": True, " female": False, "female\n": False, "male": False}
    assert_evaluates_to(
        spark, "string", text.equals_ignoring_case("x", "female"), cases
    )


def test_full_name_renders_null_parts_as_literal_none(spark):
    assert_evaluates_to(
        spark,
        "string",
        text.full_name("x", "x"),
        {None: "None None", "": " ", " A": " A  A"},
    )


def test_normalize_name_collapses_spaces_and_preserves_tabs_and_accents(spark):
    assert_evaluates_to(
        spark,
        "string",
        text.normalize_name("x"),
        {"  CAFÉ   Sul ": "café sul", "\ta  b": "\ta b"},
    )


def test_percentage_divides_first_and_returns_null_for_zero_denominator(spark):
    assert_evaluates_to(
        spark,
        "int",
        F.round(numbers.percentage(F.lit(23), "x"), 2),
        {160: 14.37, 0: None},
    )


def test_floor_to_multiple_rounds_negative_numbers_down(spark):
    assert_evaluates_to(
        spark,
        "bigint",
        numbers.floor_to_multiple("x", 100),
        {199: 100, 0: 0, -1: -100, -100: -100},
    )


def test_format_decimal_avoids_scientific_notation(spark):
    cases = {
        100.0: "100.0",
        1e7: "10000000.0",
        -0.25: "-0.25",
        1.23456789: "1.234568",
        -1e-9: "0.0",
        1e40: "1" + "0" * 40 + ".0",
        None: None,
    }
    assert_evaluates_to(spark, "double", numbers.format_decimal("x"), cases)


def test_evidence_serialization_preserves_nulls(spark):
    assert_evaluates_to(
        spark,
        "int",
        evidence.row_json(F.struct("x")),
        {1: '{"x":1}', None: '{"x":null}'},
    )
    assert_evaluates_to(
        spark,
        "int",
        evidence.delimited_payload([F.lit("F"), F.col("x")]),
        {1: "F|1", None: None},
    )


def reference_split(line, separator):
    """Split on separators preceded by an even number of quotes and unquote each field. Return None if malformed."""
    fields = [""]
    for char in line:
        if char == separator and fields[-1].count('"') % 2 == 0:
            fields.append("")
        else:
            fields[-1] += char
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    requoted = [
        '"' + value.replace('"', '""') + '"' if '"' in field else value
        for field, value in zip(fields, values)
    ]
    return values if requoted == fields else None


@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_split_fields_matches_reference_for_all_short_lines(spark, separator):
    lines = [
        "".join(line)
        for size in range(8)
        for line in itertools.product(["$", '"', separator], repeat=size)
    ]
    cases = {line: reference_split(line, separator) for line in lines}
    assert_evaluates_to(spark, "string", csv_fields.split_fields("x", separator), cases)


def test_split_fields_handles_very_long_quoted_lines(spark):
    lines = [
        '"' + 'a""' * 300_000 + '"',
        ",".join(['"a"'] * 200_000),
        '"' + "a," * 300_000,
    ]
    assert evaluate_expression(
        spark, "string", lines, F.array_size(csv_fields.split_fields("x", ","))
    ) == [1, 200_000, None]


def test_split_fields_rejects_quote_as_separator(spark):
    with pytest.raises(ValueError, match="separator"):
        csv_fields.split_fields("x", '"')


def test_detects_trailing_content_after_json_value(spark):
    cases = {
        ' {"a": 1}\n': True,
        "7": True,
        "": False,
        "{}{}": False,
        "{},{}": False,
        "{}]": False,
        None: False,
    }
    assert_evaluates_to(
        spark,
        "string",
        json_values.is_single_document(json_values.parse_with_checksum("x"), "x"),
        cases,
    )


def test_json_types(spark):
    cases = {
        "null": "null",
        "true": "boolean",
        "1": "number",
        "1.5": "number",
        "1e400": "number",
        '"1"': "string",
    }
    assert_evaluates_to(
        spark,
        "string",
        json_values.json_type(F.parse_json("x")),
        cases | {"[]": "array", "{}": "object"},
    )
