"""End-to-end CLI tests, from raw files to stored tables. All file contents are synthetic."""

import json

import pytest

from tallyhouse import cli
from tallyhouse.plans.payments.lines import HEADER
from tallyhouse.streaming.users import get_users_upsert_table
from tests.awkward_tables import APPLICATION
from tests.support import LandingZone, rows
from tests.test_users import SAMPLE_USERS


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns the rows of the table it prints."""

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        output_rows = [
            line.strip("|").split("|")
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [[cell.strip() for cell in row] for row in output_rows[1:]]

    return run_command


def test_loads_users_from_json_files(run, store, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.json").write_text(
        json.dumps({"users": SAMPLE_USERS}, indent=2)
    )
    input_options = ["--responses", tmp_path / "in", "--json"]
    run("load-users", "--store", store.root, *input_options)
    indicators = run("refresh-indicators", "--store", store.root)
    assert indicators[0] == ["media_idade", "37.2"]
    assert run("run-users", "--store", store.root, *input_options) == indicators
    assert (
        run("watch-indicators", "--store", tmp_path / "live", *input_options)
        == indicators
    )

    run("tidy-companies", "--store", store.root, "--namespace", "people")
    assert store.spark.table("people.company_dimension").first()[:3] == (
        1,
        "acme",
        "Acme",
    )


def test_loads_payments_from_landing_zone(run, store, tmp_path):
    landing = LandingZone(tmp_path / "landing")
    for day in (12, 14, 15):
        landing.deliver(f"2024-01-{day}", [HEADER, f"{day},7,1.00,,,,"])
    options = ["--store", store.root, "--landing", landing.path]
    assert sorted(
        run("run-payments", *options, "--dates", "2024-01-14", "2024-01-15")
    ) == [
        ["2024-01-14", "2", "Sunday", "archive", "1", "2"],
        ["2024-01-15", "3", "Monday", "load", "1", "1"],
    ]
    assert run("replay-weekends", "--store", store.root) == [["2024-01-15", "1"]]
    assert sorted(run("merge-ledger", *options)) == [
        ["inserted", "1"],
        ["kept", "1"],
        ["replaced", "1"],
    ]


def test_exports_are_reconciled_and_repaired(run, store, tmp_path):
    (tmp_path / "local.csv").write_text("ID;AMT_INCOME_TOTAL\n1;100\n2;5\n3;5\n4;5\n")
    (tmp_path / "gcp.csv").write_text("AMT_INCOME_TOTAL,ID\n100.0,1\n6,2\n")
    options = ["--store", store.root, "--namespace", "credit"]
    exports = ["--local", tmp_path / "local.csv", "--gcp", tmp_path / "gcp.csv"]
    tables = [
        "--source",
        "credit.application_record_local",
        "--target",
        "credit.application_record_gcp",
    ]
    summary = [["AUSENTE_GCP", "2", "1"], ["DIVERGENCIA_VALORES", "1", "2"]]

    assert run("reconcile-exports", *options, *exports) == summary
    assert run("export-findings", *options, *tables) == summary
    assert run("reconcile", *options, *tables, "--first-id", 4) == [
        ["AUSENTE_GCP", "1", "1"]
    ]
    assert sorted(run("repair", *options)) == [["insert", "2"], ["replace", "1"]]
    assert (
        run("reconcile", *options, *tables)
        == run("export-findings", *options, *tables)
        == []
    )


def test_csv_files_with_extra_columns_are_loaded_and_reconciled_by_both_variants(
    run, store, tmp_path
):
    header = ",".join([*map(str.upper, APPLICATION), "CNT_CHILDREN"])
    (tmp_path / "a.csv").write_text(
        f"{header}\n1,F,Y,N,100,Rent,-9000,,2\n2,M,Y,N,5,Rent,-1,,0\n".replace(",", ";")
    )
    (tmp_path / "b.csv").write_text(f"{header}\n1,F,Y,N,100.0,Rent,-9000,NA,3\n")
    options = ["--store", store.root, "--namespace", "own"]
    tables = ["--source", "own.a", "--target", "own.b"]
    counts = run(
        "load-csv",
        *options,
        "--path",
        tmp_path / "a.csv",
        "--table",
        "a",
        "--separator",
        ";",
    )
    assert counts == [["a", "2", "0"]]
    assert run("load-csv", *options, "--path", tmp_path / "b.csv", "--table", "b") == [
        ["b", "1", "0"]
    ]

    assert len(run("reconcile", *options, *tables)) == 2
    ((_, key, _, local, gcp, *_),) = run(
        "show-findings", *options, "--kind", "DIVERGENCIA_VALORES"
    )
    assert (
        key,
        json.loads(local)["CNT_CHILDREN"],
        json.loads(gcp)["CNT_CHILDREN"],
    ) == ("1", 2, 3)
    assert run("reconcile", *options, *tables, "--variant", "columns") == [
        ["AUSENTE_GCP", "1", "1"]
    ]


def test_query_writes_result_to_parquet(spark, run, tmp_path, awkward_dir):
    run(
        "query",
        "--name",
        "count_rows",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "counts",
    )
    assert (
        dict(spark.read.parquet(str(tmp_path / "counts")).collect())["empresas"] == 600
    )


def test_list_queries_prints_descriptions(capsys):
    cli.main(["list-queries"])
    assert "payer_statement                 Every payer's" in capsys.readouterr().out


def test_run_payments_requires_exactly_one_input_source(run, store):
    with pytest.raises(SystemExit, match="either"):
        run("run-payments", "--store", store.root)
