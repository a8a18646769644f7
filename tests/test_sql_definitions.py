"""Test that every query with a SQL definition returns the same rows as that SQL run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import all_queries, sql_definition
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_definition(query)
}

# Spark session config overrides for each table set, keyed by fixture name.
TABLE_SETS = {
    "sample_dir": {},
    "awkward_dir": {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}

MAX_CONCURRENT_QUERIES = 5


@pytest.fixture(scope="module", params=TABLE_SETS)
def results(request, spark):
    """Yield a table set's directory and a dict of futures resolving to (columns, rows) for each selected query.

    Queries run concurrently because single-threaded planning dominates their runtime on small tables.
    """
    data_dir = request.getfixturevalue(request.param)

    def run_query(name):
        session = spark.newSession()
        for key, value in TABLE_SETS[request.param].items():
            session.conf.set(key, value)
        result_df = QUERIES_WITH_SQL[name](session, data_dir)
        return result_df.columns, result_df.collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield data_dir, {
        name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, name):
    data_dir, futures = results
    expected = connect_duckdb(data_dir).execute(sql_definition(QUERIES_WITH_SQL[name]))
    columns, actual = futures[name].result()
    assert columns == [column[0] for column in expected.description]
    assert_same_rows(actual, expected.fetchall())
