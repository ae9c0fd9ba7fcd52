"""Test that every query with a reference SQL statement matches DuckDB's result."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql
from venuelens.catalogue import all_queries
from venuelens.errors import EmptyInputError

QUERIES = all_queries()
DATA_DIR_FIXTURES = ["typical_dir", "odd_dir", "unreadable_dir", "empty_dir"]

# Datasets on which each job must raise EmptyInputError instead of publishing.
EXPECTED_FAILURES = {
    "publish_clean_listings": {"empty_dir"},
    "strict_clean_retention": {"empty_dir", "unreadable_dir"},
}


def statement(name: str) -> str | None:
    sql_module = import_module(
        QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    )
    return getattr(sql_module, name.upper(), None)


@pytest.fixture(scope="module", params=list(filter(statement, QUERIES)))
def name(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def comparisons(spark, request, name) -> dict[str, Future]:
    """Compare one query with its reference SQL on each dataset, concurrently to save time."""

    def compare(data_dir: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), statement(name), data_dir)

    with ThreadPoolExecutor() as pool:
        return {
            dataset: pool.submit(compare, request.getfixturevalue(dataset))
            for dataset in DATA_DIR_FIXTURES
        }


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_query_matches_sql(name, comparisons, data):
    if data in EXPECTED_FAILURES.get(name, ()):
        assert isinstance(comparisons[data].exception(), EmptyInputError)
    else:
        comparisons[data].result()
