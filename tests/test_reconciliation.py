"""Test reconciliation findings, their evidence and persistence, and target repair. All applicants are synthetic."""

import datetime as dt
import json
import logging
import operator
import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.compare import KeyRange
from tallyhouse.plans.reconciliation import bags, exports, linkage, queries, runs
from tallyhouse.plans.reconciliation.findings import compute_whole_row_findings
from tallyhouse.plans.reconciliation.schemas import APPLICATIONS, EXPORT_LINES, TABLES
from tallyhouse.plans.users.schemas import USERS
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import Store, Table
from tests import awkward_tables
from tests.awkward_tables import APPLICATION
from tests.support import (
    application,
    assert_same_rows,
    list_data_files,
    connect_duckdb,
    executed_plans,
    with_injected_failure,
    create_df,
    get_physical_plan,
    rows,
)

ONLY_LOCAL = "AUSENTE_GCP"
ONLY_GCP = "AUSENTE_LOCAL"
DIFFERENT = "DIVERGENCIA_VALORES"
FINDING_DESCRIPTIONS = {
    ONLY_LOCAL: "existe no local mas não foi encontrado no GCP",
    ONLY_GCP: "existe no GCP mas não foi encontrado no local",
    DIFFERENT: "possui valores divergentes entre local e GCP",
}
STRICT_COLUMNS = [
    "code_gender",
    "amt_income_total",
    "days_birth",
    "flag_own_car",
    "flag_own_realty",
]

parametrize_table_sets = pytest.mark.parametrize(
    "tables", ["awkward_dir", "sample_dir", "empty_dir"]
)


def scan_tables(spark, data_dir):
    return [table.scan(spark, data_dir) for table in TABLES.values()]


def compute_expected_findings(data_dir, rows_differ, formatter):
    """Compare all row pairs per key and return findings as (type, id, description, local evidence, GCP evidence)."""
    rows_by_key = {}
    for side_index, table in enumerate(TABLES.values()):
        for values in (
            connect_duckdb(data_dir)
            .sql(f"FROM {table.name} WHERE id IS NOT NULL")
            .fetchall()
        ):
            row = dict(zip(APPLICATION, values))
            income = row["amt_income_total"]
            row["amt_income_total"] = {
                "nan": "NaN",
                "inf": "Infinity",
                "-0.0": 0.0,
            }.get(str(income), income)
            rows_by_key.setdefault(row["id"], ([], []))[side_index].append(row)
    findings = []
    for key, (local, gcp) in rows_by_key.items():
        kind = DIFFERENT if local and gcp else ONLY_LOCAL if local else ONLY_GCP
        findings += [
            (
                kind,
                key,
                f"Registro ID {key} {FINDING_DESCRIPTIONS[kind]}",
                left and formatter(kind, left),
                right and formatter(kind, right),
            )
            for left in local or [None]
            for right in gcp or [None]
            if kind != DIFFERENT or rows_differ(left, right)
        ]
    return findings


def columns_differ(left, right):
    non_null_mismatch = any(
        None not in (left[name], right[name]) and left[name] != right[name]
        for name in STRICT_COLUMNS
    )
    return non_null_mismatch or (left["occupation_type"] or "") != (
        right["occupation_type"] or ""
    )


def piped(kind, row):
    income = row["amt_income_total"]
    occupation = row["occupation_type"]
    if isinstance(income, float):
        whole, fraction = (
            f"{Decimal(repr(income)).quantize(Decimal('1e-6'), ROUND_HALF_UP, Context(60)):f}".split(
                "."
            )
        )
        income = f"{whole}.{fraction.rstrip('0') or '0'}"
    occupation = "NULL" if occupation is None else occupation
    extra_fields = (
        [row["days_birth"], occupation]
        if kind == DIFFERENT
        else [row["name_income_type"]]
    )
    fields = [row["code_gender"], income, *extra_fields]
    return None if None in fields else "|".join(map(str, fields))


@parametrize_table_sets
def test_whole_row_findings_match_reference(spark, request, tables, as_if_large):
    data_dir = request.getfixturevalue(tables)
    actual = [
        (*row[:3], *[text and json.dumps(json.loads(text)) for text in row[3:5]])
        for row in queries.reconcile_whole_row(spark, data_dir).collect()
    ]
    assert_same_rows(
        actual,
        compute_expected_findings(
            data_dir, operator.ne, lambda _, row: json.dumps(row)
        ),
    )


@parametrize_table_sets
def test_column_findings_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = compute_expected_findings(data_dir, columns_differ, piped)
    assert_same_rows(
        [row[:5] for row in queries.reconcile_columns(spark, data_dir).collect()],
        expected,
    )


def test_filter_finding_type_returns_all_matches_with_evidence(spark, awkward_dir):
    expected = compute_expected_findings(
        awkward_dir, operator.ne, lambda _, row: json.dumps(row)
    )
    actual = queries.filter_finding_type(spark, awkward_dir).collect()
    actual = [
        (*row[:3], *[json.dumps(json.loads(text)) for text in row[3:5]])
        for row in actual
    ]
    assert_same_rows(
        actual, [finding for finding in expected if finding[0] == DIFFERENT]
    )


def test_reconcile_pairs_rows_once_without_shuffling_evidence(
    spark, store, awkward_dir
):
    with executed_plans(spark) as plans:
        runs.reconcile(*scan_tables(spark, awkward_dir), store)
    (pairing_plan,) = [plan for plan in plans if "source_block" in plan]
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", pairing_plan)
    assert shuffle_inputs and not any("dados_" in columns for columns in shuffle_inputs)


def test_heavily_duplicated_rows_produce_all_findings(spark, store):
    source_df = spark.range(30_000).selectExpr(
        "IF(id < 150, 1, 2) AS id", "'a' AS value"
    )
    findings_df = runs.reconcile(
        source_df, spark.range(200).selectExpr("1 AS id", "'b' AS value"), store
    )
    assert rows(runs.count_findings_per_key(findings_df)) == [
        (ONLY_LOCAL, 2, 29_850),
        (DIFFERENT, 1, 30_000),
    ]


def test_exports_are_compared_on_all_header_columns(spark, tmp_path):
    files = {
        (1, "local"): [
            "ID;AMT_INCOME_TOTAL;TAG;a.b",
            "1;-0.0;x;",
            "2;5;x;",
            "2;5;x;",
            "3;5;NA;k",
            "4;5;x;",
            "bad;5;;",
        ],
        (2, "local"): ["ID", "5", "6"],
        (3, "gcp"): [
            '"TAG",ID,AMT_INCOME_TOTAL,tag,id',
            "x,1.0,0,,",
            "y,2,6,,",
            ",3,5,,",
            ",5,,z,9",
            ",6,,,",
            ",7,,,",
        ],
    }
    lines = [
        (file_id, n, side, text)
        for (file_id, side), texts in files.items()
        for n, text in enumerate(texts, start=1)
    ]
    data_dir = awkward_tables.write(tmp_path, {"application_csv_lines": lines})
    assert rows(queries.reconcile_exports_all_columns(spark, data_dir)) == [
        (ONLY_LOCAL, 4, "", 1),
        (ONLY_GCP, 7, "", 1),
        (DIFFERENT, 2, "AMT_INCOME_TOTAL,TAG", 2),
        (DIFFERENT, 3, "a.b", 1),
        (DIFFERENT, 5, "id,tag", 1),
    ]


def test_empty_exports_have_no_findings_and_scratch_schema_is_dropped(spark, empty_dir):
    assert queries.reconcile_exports_all_columns(spark, empty_dir).collect() == []
    schemas_before = rows(spark.sql("SHOW SCHEMAS"))
    with scratch_scope():
        queries.snapshots_csv_load(spark, empty_dir)
        assert spark.sql("SHOW SCHEMAS").count() == len(schemas_before) + 1
    assert rows(spark.sql("SHOW SCHEMAS")) == schemas_before


def test_preview_returns_first_ten_findings(spark, awkward_dir):
    expected = rows(compute_expected_findings(awkward_dir, columns_differ, piped))[:10]
    assert [
        tuple(row) for row in queries.preview_findings(spark, awkward_dir).collect()
    ] == expected


def test_reconcile_variants_differ_on_nulls_and_compared_columns(spark, store):
    detected_by_both = [{"amt_income_total": 200.0}, {"occupation_type": None}]
    changes = [*detected_by_both, {"code_gender": None}, {"name_income_type": "x"}, {}]
    source_df = create_df(spark, APPLICATIONS, [application(key) for key in range(5)])
    target_df = create_df(
        spark,
        APPLICATIONS,
        [application(key, **change) for key, change in enumerate(changes)],
    )
    assert [
        row[1] for row in rows(runs.reconcile(source_df, target_df, store, "whole_row"))
    ] == [0, 1, 2, 3]
    assert [
        row[3:5] for row in rows(runs.reconcile(source_df, target_df, store, "columns"))
    ] == [
        ("F|100.0|-10000|Clerk", "F|200.0|-10000|Clerk"),
        ("F|100.0|-10000|Clerk", "F|100.0|-10000|NULL"),
    ]


def test_findings_are_symmetric_and_self_comparison_with_unique_keys_is_empty(
    spark, awkward_dir
):
    source_df, target_df = scan_tables(spark, awkward_dir)
    swapped_kinds = {ONLY_LOCAL: ONLY_GCP, ONLY_GCP: ONLY_LOCAL, DIFFERENT: DIFFERENT}
    swapped_findings = compute_whole_row_findings(target_df, source_df).collect()
    expected = [
        (swapped_kinds[kind], key, gcp, local, count)
        for kind, key, _, local, gcp, count in swapped_findings
    ]
    assert_same_rows(
        compute_whole_row_findings(source_df, target_df).drop("descricao"), expected
    )

    users_df = USERS.scan(spark, awkward_dir)
    assert compute_whole_row_findings(users_df, users_df).isEmpty()


def test_reconcile_overwrites_previous_findings_even_with_empty_result(spark, store):
    source_df = create_df(spark, APPLICATIONS, map(application, range(1, 6)))
    target_df = create_df(spark, APPLICATIONS, [])
    initial_df = runs.reconcile(source_df, target_df, store)
    for bounds, expected_keys in [(KeyRange(2, 3), [2, 3]), (KeyRange(3, 2), [])]:
        runs.reconcile(source_df, target_df, store, bounds=bounds)
        stored_df = runs.get_findings_table(store, "whole_row").read()
        assert ([row[1] for row in rows(stored_df)], stored_df.dtypes) == (
            expected_keys,
            initial_df.dtypes,
        )


def test_reconcile_uses_single_timestamp_and_utc_date_and_logs_counts_descending(
    spark, store, caplog
):
    source_df, target_df = (
        create_df(spark, APPLICATIONS, map(application, keys)) for keys in ([1], [2, 3])
    )
    run_time = dt.datetime(
        2024, 1, 15, 22, 30, tzinfo=dt.timezone(dt.timedelta(hours=-3))
    )
    with caplog.at_level(logging.INFO, "tallyhouse"):
        findings_df = runs.reconcile(source_df, target_df, store, as_of=run_time)
    timestamps_df = findings_df.selectExpr(
        "data_validacao", "unix_seconds(data_processamento)"
    ).distinct()
    assert rows(timestamps_df) == [(dt.date(2024, 1, 16), run_time.timestamp())]
    assert [message.split(": ")[1] for message in caplog.messages] == [
        f"{ONLY_GCP} 2",
        f"{ONLY_LOCAL} 1",
    ]


def test_schema_mismatch_marks_every_pair_as_different(spark):
    source_df = create_df(spark, "code bigint, a int, b int", [(1, 5, 6)])
    findings_df = compute_whole_row_findings(
        source_df, source_df.select("code", "b", "a"), key="code"
    )
    assert rows(findings_df.drop("descricao")) == [
        (DIFFERENT, 1, '{"code":1,"a":5,"b":6}', '{"code":1,"b":6,"a":5}', 1)
    ]


@pytest.mark.parametrize(
    "column",
    [
        "{} AS `net.income`",
        "map('a', {}) AS source",
        "array(struct(timestamp_micros({}) AS t)) AS copies",
    ],
)
def test_comparison_supports_special_column_names_and_nested_types(spark, column):
    source_df, target_df = (
        spark.range(2).selectExpr("id", column.format(value)) for value in ("id", "1")
    )
    (finding,) = compute_whole_row_findings(source_df, target_df).collect()
    assert finding[:2] == (DIFFERENT, 0)
    assert finding.dados_local != finding.dados_gcp


def test_sorted_export_is_ordered_across_files_and_partitioned_by_type(
    spark, store, awkward_dir, as_if_large
):
    table = runs.export_sorted_findings(*scan_tables(spark, awkward_dir), store)
    exported_rows = [
        row
        for file in sorted(list_data_files(table.path))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [row["list_pos"] for row in exported_rows] == list(
        range(1, len(exported_rows) + 1)
    )
    assert all(row["dados_local"] or row["dados_gcp"] for row in exported_rows)
    assert "PartitionFilters: [isnotnull(tipo" in get_physical_plan(
        runs.filter_finding_type(table.read(), ONLY_GCP)
    )


def test_load_exports_overwrites_tables_and_loads_or_quarantines_every_line(
    spark, tmp_path, awkward_dir
):
    store = Store(spark, str(tmp_path), namespace="exports")
    Table(store, "application_record_local").replace(spark.range(3))
    lines_df = EXPORT_LINES.scan(spark, awkward_dir)
    loaded_by_side = exports.load_exports(exports.split_by_side(lines_df), store)

    assert spark.table("exports.application_record_local").columns == list(APPLICATION)
    quarantine_df = spark.table(f"exports.{exports.QUARANTINE_TABLE}")
    assert_same_rows(quarantine_df, queries.export_quarantine(spark, awkward_dir))
    for side, loaded_df in loaded_by_side.items():
        side_filter = f"side = '{side}' AND line_no > 1"
        assert (
            loaded_df.count() + quarantine_df.filter(side_filter).count()
            == lines_df.filter(side_filter).count()
        )


def test_repair_target_updates_in_place_and_preserves_null_key_rows(
    spark, store, awkward_dir
):
    source_df, target_df = scan_tables(spark, awkward_dir)
    table = Table(store, "copy")
    table.ensure(target_df)
    with pytest.raises(Exception, match="stopped midway"):
        bags.repair_target(with_injected_failure(source_df), table.read(), table)
    assert_same_rows(table.read(), target_df)

    bags.repair_target(source_df, table.read(), table)
    assert_same_rows(
        table.read(),
        source_df.filter("id IS NOT NULL").union(target_df.filter("id IS NULL")),
    )


def test_linkage_finds_true_matches_despite_noise_and_skips_ties(spark, as_if_large):
    rng = random.Random(0)
    domains = [
        "FM",
        "YN",
        "YN",
        [float(n) for n in range(5000)],
        "abcd",
        range(-25000, -7000),
        [None, *"abcdefgh"],
    ]

    def make_applicant():
        return [rng.choice(domain) for domain in domains]

    def add_noise(values):
        return [
            rng.choice(domain) if rng.random() < 0.06 else value
            for value, domain in zip(values, domains)
        ]

    applicants = {key: make_applicant() for key in range(1300)}
    rekeyed_ids = range(1000, 1300)
    duplicate_values = make_applicant()
    null_key_values = make_applicant()
    local = [(key, *values) for key, values in applicants.items()]
    gcp = [
        (key + 10_000 * (key in rekeyed_ids), *add_noise(values))
        for key, values in applicants.items()
    ]
    local += [(key, *make_applicant()) for key in range(2000, 2300)]
    local += [
        (3000, *duplicate_values),
        (3001, *duplicate_values),
        (None, *null_key_values),
        (None, *null_key_values),
    ]
    gcp += [(key, *make_applicant()) for key in range(4000, 4300)] + [
        (5000, *duplicate_values),
        (5001, *null_key_values),
    ]
    identifying_values = make_applicant()[3:]
    local.append((3002, "F", "Y", "Y", *identifying_values))
    gcp.append((5002, "M", "N", "N", *identifying_values))

    links = linkage.link_records(
        create_df(spark, APPLICATIONS, local), create_df(spark, APPLICATIONS, gcp)
    ).collect()
    actual = {(link.local_id, link.gcp_id) for link in links}
    expected = {(key, key + 10_000) for key in rekeyed_ids} | {(None, 5001)}
    assert len(actual & expected) >= 0.97 * max(len(expected), len(actual))
    assert sum(link.differing_columns != "" for link in links) > 50
    assert (
        len({link.local_id for link in links})
        == len({link.gcp_id for link in links})
        == len(links)
    )
    assert {(None, 5001), (3002, 5002)} <= actual
    assert all(link.gcp_id != 5000 for link in links)


@parametrize_table_sets
def test_linkage_reports_exactly_the_differing_columns(spark, request, tables):
    for link in queries.unmatched_record_linkage(
        spark, request.getfixturevalue(tables)
    ).collect():
        local, gcp = json.loads(link.dados_local), json.loads(link.dados_gcp)
        assert (local.pop("id"), gcp.pop("id")) == (link.local_id, link.gcp_id)
        assert (
            ",".join(name for name in local if local[name] != gcp[name])
            == link.differing_columns
        )
        assert 0.5 <= link.match_probability <= 1


def test_linkage_finds_all_rekeyed_records(spark, sample_dir):
    exact_matches = (
        queries.rekeyed_records(spark, sample_dir)
        .select("local_id", "gcp_id")
        .collect()
    )
    assert set(exact_matches) < set(
        queries.unmatched_record_linkage(spark, sample_dir)
        .select("local_id", "gcp_id")
        .collect()
    )
