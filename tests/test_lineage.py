"""Tests for grouping linked territory codes into lineages (connected components)."""

from airtally.operators.lineage import territory_lineage
from tests.builders import make_star_schema
from tests.comparison import rows_of


def count_by_lineage(spark, locations):
    lineage_df = territory_lineage(
        make_star_schema(spark, locations=locations).locations
    )
    return rows_of(lineage_df.groupBy("lineage_code", "code_count").count())


def test_long_chain_and_many_codes_sharing_a_name_each_form_one_lineage(spark):
    chain_rows = [
        (f"a{n:04d}", f"Name {n + offset}", "D", "R")
        for n in range(1000)
        for offset in (0, 1)
    ]
    same_name_rows = [(f"b{n:04d}", "Crowded", "D", "R") for n in range(2000)]
    assert count_by_lineage(spark, chain_rows + same_name_rows) == [
        ("a0000", 1000, 1000),
        ("b0000", 2000, 2000),
    ]


def test_null_names_and_codes_do_not_link_territories(spark):
    locations = [
        ("a", "One", None, "R"),
        ("b", "One", None, "R"),
        ("a", "Two", "D", "R"),
        (None, "Two", "D", "R"),
        (None, "Three", "D", "R"),
        ("b", "Three", "D", "R"),
    ]
    assert count_by_lineage(spark, locations) == [("a", 1, 1), ("b", 1, 1)]
