"""Tests for the user job and its reports. All people, addresses and responses are synthetic."""

import datetime as dt
import itertools
import json
import random
import re
from collections import Counter

import pytest

from tallyhouse.plans.users import companies, duplicates, queries
from tallyhouse.plans.users.indicators import load_and_refresh
from tallyhouse.plans.users.load import LoadReport, UserTables, load_users
from tallyhouse.plans.users.responses import extract_accepted_records, audit_responses
from tallyhouse.plans.users.schemas import COMPANIES, RESPONSES
from tests.support import (
    assert_same_rows,
    compute_expected_components,
    list_data_files,
    connect_duckdb,
    create_df,
    get_physical_plan,
    rows,
)


def make_user_record(user_id, age=30, gender="male", department="Sales", **overrides):
    company = {"name": "Acme", "title": "Clerk", "department": department}
    fields = {
        "firstName": "Ana",
        "lastName": "Dois",
        "email": "ana@mail.example",
        "phone": None,
        "company": company,
    }
    return {"id": user_id, "age": age, "gender": gender, **fields, **overrides}


def make_responses_df(spark, *bodies):
    """Build one response per body (a list of records or raw text), with IDs and fetch times in argument order."""
    texts = [
        body if isinstance(body, str) else json.dumps({"users": body})
        for body in bodies
    ]
    return create_df(
        spark,
        RESPONSES.schema,
        [(n, dt.datetime(2024, 1, 1, n), 200, text) for n, text in enumerate(texts)],
    )


SAMPLE_USERS = [
    make_user_record(1, 39, "female", "Engineering"),
    make_user_record(2, 40, "male", "engineering"),
    make_user_record(3, 25, "FEMALE", "Security"),
    make_user_record(4, None, None, "Technology", lastName=None),
    make_user_record(5, 52, "male", "Sales"),
    make_user_record(6, 30, "male", None),
]


def test_job_returns_four_sorted_indicators_and_reload_reweights_it_percentage(
    spark, store
):
    tables = UserTables(store)
    assert [
        tuple(row)
        for row in load_and_refresh(
            make_responses_df(spark, SAMPLE_USERS), tables
        ).collect()
    ] == [
        ("media_idade", 37.2),
        ("percentual_mulheres", 33.33),
        ("percentual_ti_menos_40", 50.0),
        ("total_departamentos_unicos", 5.0),
    ]
    assert tables.users.read().filter("id = 4").first().nome == "Ana None"

    refreshed = dict(
        load_and_refresh(
            make_responses_df(spark, SAMPLE_USERS, SAMPLE_USERS[:1]), tables
        ).collect()
    )
    assert (
        len(refreshed),
        refreshed["percentual_ti_menos_40"],
        refreshed["media_idade"],
    ) == (4, 60.0, 37.2)


def test_invalid_record_rejects_only_its_own_response(spark, store):
    tables = UserTables(store)
    responses_df = make_responses_df(
        spark,
        [make_user_record(1), make_user_record(2, company=None)],
        [make_user_record(3, age=1), make_user_record(3, age=None)],
        "<html>",
    )
    assert load_users(responses_df, tables) == LoadReport(
        responses=3, rejected_responses=2, records_read=4, records_loaded=2
    )
    assert rows(tables.users.read().select("id", "idade")) == [(3, None)]
    assert rows(tables.companies.read().select("id", "usuario_id")) == [(1, 3), (2, 3)]


def test_incremental_load_skips_processed_responses_and_preserves_company_files(
    spark, store
):
    tables = UserTables(store).ensure(
        companies=create_df(spark, COMPANIES.schema, [(40, 9, None, None, None)])
    )
    load_users(make_responses_df(spark, SAMPLE_USERS[:2]), tables)
    user_files_before = list_data_files(tables.users.path)
    company_files_before = list_data_files(tables.companies.path)

    assert load_users(make_responses_df(spark, SAMPLE_USERS[:2]), tables) == LoadReport(
        0, 0, 0, 0
    )
    assert list_data_files(tables.users.path) == user_files_before

    load_users(make_responses_df(spark, SAMPLE_USERS[:2], SAMPLE_USERS[:1]), tables)
    assert rows(tables.companies.read().select("id", "usuario_id")) == [
        (40, 9),
        (41, 1),
        (42, 2),
        (43, 1),
    ]
    assert (
        company_files_before.items() <= list_data_files(tables.companies.path).items()
    )


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("latest_load", "replace"),
        ("loaded_responses", "append"),
        ("users", "replace"),
        ("companies", "append"),
    ],
)
def test_load_interrupted_at_any_write_recovers_without_duplicates(
    spark, store, monkeypatch, table, write
):
    def interrupt_write(*_):
        raise InterruptedError

    interrupted_tables = UserTables(store).ensure()
    monkeypatch.setattr(getattr(interrupted_tables, table), write, interrupt_write)
    with pytest.raises(InterruptedError):
        load_users(
            make_responses_df(
                spark, [make_user_record(1, age=20), make_user_record(2)]
            ),
            interrupted_tables,
        )

    tables = UserTables(store)
    load_users(
        make_responses_df(
            spark,
            [make_user_record(1, age=20), make_user_record(2)],
            [make_user_record(1, age=21)],
        ),
        tables,
    )
    assert rows(tables.users.read().select("id", "idade")) == [(1, 21), (2, 30)]
    assert rows(tables.companies.read().select("id", "usuario_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_parsing_follows_json_standard(spark):
    valid_body = json.dumps({"users": [make_user_record(1)]})
    cases = {
        valid_body.replace('"id": 1', '"id": "x", "id": 1'): "accepted",
        valid_body.replace('"id"', '"\\u0069d"'): "accepted",
        valid_body.replace('"id": 1', f'"id": {-(2**63)}'): "accepted",
        valid_body.replace('"id": 1', '"id": 1e0'): "bad_record",
        valid_body.replace('"id"', '"ID"'): "bad_record",
        valid_body.replace('"age": 30', '"age": NaN'): "bad_json",
        valid_body.replace("]}", ",]}"): "bad_json",
        valid_body.replace('"', "'"): "bad_json",
    }
    assert [
        outcome
        for _, outcome, *_ in rows(audit_responses(make_responses_df(spark, *cases)))
    ] == list(cases.values())


def test_extraction_parses_body_once_without_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        extract_accepted_records(RESPONSES.scan(spark, awkward_dir))
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_raw_records_match_elements_of_parseable_users_arrays(spark, awkward_dir):
    expected = {}
    for response_id, _, _, body in (
        connect_duckdb(awkward_dir)
        .sql("FROM user_responses WHERE http_status < 400")
        .fetchall()
    ):
        try:
            elements = json.loads(body)["users"]
        except (ValueError, TypeError, KeyError):
            continue
        if isinstance(elements, list):
            expected |= {
                (response_id, position): element
                for position, element in enumerate(elements)
            }
    actual = queries.scan_json_envelope(spark, awkward_dir).collect()
    assert {
        (row.response_id, row.record_pos): json.loads(row.raw) for row in actual
    } == expected


def test_consecutive_row_deduplication_is_idempotent(spark, awkward_dir):
    companies_df = COMPANIES.scan(spark, awkward_dir)
    deduplicated_df = companies.deduplicate_consecutive_rows(companies_df)
    assert sum(row.copies for row in deduplicated_df.collect()) == companies_df.count()
    assert {
        row.copies
        for row in companies.deduplicate_consecutive_rows(
            deduplicated_df.select(companies_df.columns)
        ).collect()
    } == {1}


def test_company_keys_are_stable_when_rows_are_appended(spark, sample_dir):
    companies_df = COMPANIES.scan(spark, sample_dir)
    keys_before, keys_after = (
        set(
            companies.get_distinct_companies(df)
            .select("clean_name", "company_key")
            .collect()
        )
        for df in (companies_df.filter("id < 300"), companies_df)
    )
    assert keys_before < keys_after


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_contact_clusters_match_reference_implementation(
    spark, request, tables, as_if_large
):
    data_dir = request.getfixturevalue(tables)
    users = (
        connect_duckdb(data_dir)
        .sql("SELECT id, email, telefone FROM usuarios")
        .fetchall()
    )
    first_user_by_contact, edges = {}, []
    for user_id, email, phone in users:
        contacts = [
            "@" in (email or "") and email.strip(" ").encode().lower(),
            re.sub("[^0-9]", "", phone or ""),
        ]
        edges += [
            (user_id, first_user_by_contact.setdefault(contact, user_id))
            for contact in contacts
            if contact
        ]
    roots = compute_expected_components([user[0] for user in users], edges)
    sizes = Counter(roots.values())
    expected = [(user_id, root, sizes[root]) for user_id, root in roots.items()]
    assert_same_rows(queries.user_contact_clusters(spark, data_dir), expected)


def is_one_edit_apart(left, right):
    short, long = sorted([left, right], key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) - len(short) == 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def compute_expected_name_clusters(names):
    name_counts = Counter(
        filter(
            None, (re.sub(" +", " ", (name or "").lower().strip(" ")) for name in names)
        )
    )
    roots = compute_expected_components(
        name_counts,
        [
            pair
            for pair in itertools.combinations(name_counts, 2)
            if is_one_edit_apart(*pair)
        ],
    )
    clusters = {
        root: [name for name in name_counts if roots[name] == root]
        for root in roots.values()
    }
    canonical = {
        root: min(members, key=lambda name: (-name_counts[name], name))
        for root, members in clusters.items()
    }
    return [
        (name, name_counts[name], canonical[root], len(clusters[root]))
        for name, root in roots.items()
    ]


def test_name_clusters_match_brute_force_pairwise_comparison(spark, as_if_large):
    rng = random.Random(0)
    long_name = "".join(rng.choices("abcdef", k=400))
    names = ["".join(rng.choices("aAbcé𝒜 ", k=rng.randrange(3, 9))) for _ in range(500)]
    names += [
        None,
        "",
        "  ",
        "xy",
        "yx",
        "q",
        long_name,
        long_name[:200] + long_name[201:],
        long_name + "zz",
        "pasted " * 200_000,
    ]
    companies_df = create_df(
        spark,
        COMPANIES.schema,
        [(n, 1, name, None, None) for n, name in enumerate(names)],
    )
    assert_same_rows(
        duplicates.cluster_company_names(companies_df),
        compute_expected_name_clusters(names),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_stored_company_name_clusters_match_reference_implementation(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    names = [
        name
        for (name,) in connect_duckdb(data_dir)
        .sql("SELECT nome_empresa FROM empresas")
        .fetchall()
    ]
    assert_same_rows(
        queries.company_name_clusters(spark, data_dir),
        compute_expected_name_clusters(names),
    )


def test_very_long_names_link_only_when_one_edit_apart(spark):
    base_name, unrelated_name = (
        "".join(random.Random(seed).choices("abcé", k=200_000)) for seed in (1, 2)
    )
    names = [
        base_name,
        base_name[:70_000] + base_name[70_001:],
        f"x{base_name}",
        f"{base_name[:-1]}x",
        unrelated_name,
        f"x{unrelated_name[1:-1]}x",
    ]
    names += ["y" * length for length in (63, 64, 65, 67)]
    companies_df = create_df(
        spark,
        COMPANIES.schema,
        [(n, 1, name, None, None) for n, name in enumerate(names)],
    )
    sizes = dict(
        duplicates.cluster_company_names(companies_df)
        .select("clean_name", "cluster_size")
        .collect()
    )
    assert [sizes[name] for name in names] == [4, 4, 4, 4, 1, 1, 3, 3, 3, 1]


def make_body_with_ignored_field(key, value):
    return json.dumps({"users": [make_user_record(1)]})[:-1] + f', "{key}": {value}}}'


def test_parses_very_large_and_deeply_nested_bodies(spark):
    bodies = [
        make_body_with_ignored_field("blob", f'"{"x" * 21_000_000}"'),
        make_body_with_ignored_field("deep", "[" * 1100 + "]" * 1100),
    ]
    bodies += [
        make_body_with_ignored_field("digits", "7" * 2000),
        make_body_with_ignored_field("users", "[]"),
        make_body_with_ignored_field("cut", "[" * 5000),
    ]
    bodies += ["{'users': []}", make_body_with_ignored_field("number", "NaN")]
    outcomes = [
        row[1] for row in rows(audit_responses(make_responses_df(spark, *bodies)))
    ]
    assert outcomes == ["accepted"] * 4 + ["bad_json"] * 3


@pytest.mark.parametrize(("length", "depth"), [(60_000, 1), (1, 5000)])
def test_valid_body_exceeding_parser_limits_raises_with_response_id(
    spark, length, depth
):
    responses_df = make_responses_df(
        spark, [], make_body_with_ignored_field("k" * length, "[" * depth + "]" * depth)
    )
    with pytest.raises(Exception, match="response 1 is beyond the limits"):
        extract_accepted_records(responses_df).collect()
