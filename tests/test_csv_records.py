"""Tests for reading CSV files with arbitrary schemas. All data, including malformed records, is synthetic."""

import random
import re
from collections import defaultdict

import pytest

from tallyhouse.plans.reconciliation import queries
from tallyhouse.sources.csv_lines import NULL_TOKENS
from tallyhouse.sources.csv_records import CsvRecords, scan_csv
from tallyhouse.sources.tables import Table
from tests.support import connect_duckdb, create_df, rows


def read_record(lines, start, separator):
    """Parse one record character by character. Return (fields, last line index), or (None, start) if malformed."""
    fields, state = [""], "start"
    for end in range(start, len(lines)):
        for char in lines[end][1]:
            if state == "quoted":
                state = "closed" if char == '"' else state
                fields[-1] += char.strip('"')
            elif char == separator:
                fields, state = [*fields, ""], "start"
            elif char == '"' and state != "plain":
                fields[-1] += char * (state == "closed")
                state = "quoted"
            elif state == "closed":
                return None, start
            else:
                fields[-1] += char
                state = "plain"
        if state != "quoted":
            return fields, end
        fields[-1] += "\n"
    return None, start


def compute_expected_records(all_lines, separator):
    files = defaultdict(dict)
    for file_id, line_no, text in all_lines:
        files[file_id][line_no] = text
    for file_id, lines_by_number in files.items():
        header, start = lines_by_number.pop(1, '"'), 0
        header_match = re.fullmatch(
            f'(("([^"]|"")*"|[^"{separator}]*){separator})+', header + separator
        )
        num_columns, lines = header_match and len(
            read_record([(1, header)], 0, separator)[0]
        ), sorted(lines_by_number.items())
        while start < len(lines):
            fields, end = read_record(lines, start, separator)
            if fields and num_columns and len(fields) <= num_columns:
                result = "loaded", [
                    None if text in NULL_TOKENS else text
                    for text in (fields + [""] * num_columns)[:num_columns]
                ]
            else:
                result = (
                    "bad_quoting"
                    if not fields
                    else "too_many_fields" if num_columns else "bad_header"
                ), None
            if lines[start][1]:
                yield file_id, lines[start][0], lines[end][0], *result
            start = end + 1


def test_maps_columns_by_file_header_and_infers_schema_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id;net.income;job title;unused\n1;100;"say ""hi""; bye";NA\n2;N/A;NULL;\n'
    )
    (tmp_path / "b.csv").write_text("job title;id;net.income\n clerk ;3;0.5\nshort;4\n")
    df = scan_csv(spark, str(tmp_path), ";")
    assert dict(df.dtypes) == {
        "id": "bigint",
        "job title": "string",
        "net.income": "double",
        "unused": "string",
    }
    assert rows(df) == [
        (1, 'say "hi"; bye', 100.0, None),
        (2, None, None, None),
        (3, " clerk ", 0.5, None),
        (4, "short", None, None),
    ]


def test_randomly_quoted_records_match_sequential_parser(spark, as_if_large):
    rng = random.Random(0)
    headers = [(0, 1, "a,b,c"), (1, 1, '"a",b'), (2, 1, 'a"b')]
    lines = headers + [
        (file_id, line_no, "".join(rng.choices('"",a', k=rng.randrange(5))))
        for file_id, length in enumerate([1500, 300, 40, 40])
        for line_no in range(2, length)
    ]
    records_df = CsvRecords(
        create_df(spark, "file_id bigint, line_no bigint, line_text string", lines), ","
    ).records
    assert rows(records_df.drop("record_text")) == sorted(
        compute_expected_records(lines, ",")
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_csv_general_load_returns_records_from_all_three_sources(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sources = {
        "payments": ("payment_lines", ","),
        "local": ("application_csv_lines WHERE side = 'local'", ";"),
        "gcp": ("application_csv_lines WHERE side = 'gcp'", ","),
    }
    expected = [
        (source, *record)
        for source, (table, separator) in sources.items()
        for lines in [
            connect_duckdb(data_dir)
            .sql(f"SELECT file_id, line_no, line_text FROM {table}")
            .fetchall()
        ]
        for record in compute_expected_records(lines, separator)
    ]
    assert rows(queries.csv_general_load(spark, data_dir)) == sorted(expected)
