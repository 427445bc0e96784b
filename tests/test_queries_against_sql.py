"""Check every query's output shape, and compare queries with exact results against their DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.crosscheck import build_duckdb_sql, has_duckdb_sql
from martwright.queries import QUERIES
from martwright.session import overridden
from tests.support import assert_same_rows, assert_shape, connect_duckdb, collect_rows

EXACT_QUERIES = [name for name in QUERIES if has_duckdb_sql(name)]


@pytest.fixture(scope="module")
def folders(data_root, hostile_dir, empty_dir):
    return {
        "supplied": f"{data_root}/sf0.001",
        "hostile": hostile_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders, large_data_settings):
    """Submit all selected cases to a thread pool up front, since one query on small inputs leaves most cores idle."""

    def run_query(name, inputs):
        session = spark.newSession()
        with overridden(session, large_data_settings if inputs == "hostile" else {}):
            result_df = QUERIES[name](session, folders[inputs])
            return result_df.dtypes, collect_rows(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (case["name"], case["inputs"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("inputs", ["supplied", "hostile", "empty"])
def test_query_matches_reference_sql(results, folders, name, inputs):
    expected = connect_duckdb(folders[inputs]).sql(build_duckdb_sql(name))
    dtypes, rows = results[name, inputs].result()
    assert_shape(name, dtypes, rows)
    columns = [column for column, _ in dtypes]
    assert sorted(columns) == sorted(expected.columns)
    positions = [expected.columns.index(column) for column in columns]
    assert_same_rows(
        rows,
        [tuple(row[position] for position in positions) for row in expected.fetchall()],
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in EXACT_QUERIES]
)
@pytest.mark.parametrize("inputs", ["supplied"])
def test_query_without_reference_sql_has_expected_shape(results, name, inputs):
    assert_shape(name, *results[name, inputs].result())
