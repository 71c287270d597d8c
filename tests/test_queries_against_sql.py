"""Tests that each query matches its reference SQL statement, where one is defined."""

import inspect

import pytest

from airtally.queries.directory import QUERY_REGISTRY
from tests.comparison import compare_all

CASES = {
    name: (query, sql)
    for name, query in QUERY_REGISTRY.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward, nothing broadcast"]
)
def on_filled_tables(request, spark, sample_folder, awkward_folder):
    session = spark.newSession()
    if request.param.endswith("nothing broadcast"):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        session.conf.set("spark.sql.shuffle.partitions", 3)
    folder = sample_folder if request.param == "sample" else awkward_folder
    return compare_all(session, folder, CASES)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_folder):
    return compare_all(spark, empty_folder, CASES)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_populated_tables(on_filled_tables, name):
    assert on_filled_tables[name].result() > 0


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
