"""Tests for catalog labels, filter options and default selections."""

from airtally.operators import catalogs
from airtally.operators.selection import Selection
from tests.builders import make_fact, make_star_schema
from tests.comparison import rows_of


def test_label_lists_most_frequent_names_first(spark):
    substance_rows = [("X", name) for name in ("c", "c", "b", "a", "", None)]
    star = make_star_schema(
        spark,
        [make_fact(substance="Y", value=0.0)],
        substances=[*substance_rows, ("Z", None)],
    )
    catalog_df = catalogs.substance_catalog(star)
    assert rows_of(catalog_df) == [("X", "X (c, a...)", 3, 1), ("Y", "Y", 0, 2)]


def test_duplicate_label_resolves_to_max_code_and_unknown_labels_are_ignored(spark):
    codes = ("0009", "0010")
    star = make_star_schema(
        spark,
        [make_fact(substance=code) for code in codes],
        indicators=[("102", "Captured")],
        substances=[(code, "Dust") for code in codes],
    )
    assert catalogs.resolve_labels(star, "substance", ["Unknown", "Dust"]) == ["0010"]
    assert catalogs.resolve_labels(
        star, "code", ["Dust", "101 - (без расшифровки)"]
    ) == ["101"]
    assert catalogs.default_selection(star) == Selection(
        "1", (2020,), substances=("0010",)
    )


def test_facets_sort_text_by_code_point_and_years_numerically(spark):
    facts = [
        make_fact(section=s, year=y)
        for s, y in (("2", 999), ("10", 2020), ("А", 5), ("Ё", None))
    ]
    facets = (
        catalogs.facet_values(make_star_schema(spark, facts))
        .orderBy("position")
        .collect()
    )
    assert [row.facet_value for row in facets if row.facet == "section"] == [
        "10",
        "2",
        "Ё",
        "А",
    ]
    assert [row.facet_value for row in facets if row.facet == "year"] == [
        "5",
        "999",
        "2020",
    ]


def test_code_options_require_non_empty_code_in_indicator_dimension(spark):
    assert (
        catalogs.code_options(
            make_star_schema(spark, [make_fact()], [("", "No code")])
        ).count()
        == 0
    )
    options_df = catalogs.code_options(
        make_star_schema(spark, [make_fact()], [("other", None)])
    )
    assert rows_of(options_df) == [("101", "101 - (без расшифровки)", 1)]


def test_default_selection_has_no_filters_for_empty_tables(spark):
    assert catalogs.default_selection(make_star_schema(spark)) == Selection()
