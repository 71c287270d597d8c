"""Tests for the report view and report tables, using hand-calculated expected values."""

from functools import partial

import pytest

from airtally.operators import reports
from airtally.operators.catalogs import substance_labels
from airtally.operators.dimensions import without_fanout
from airtally.operators.display import with_display_headers
from airtally.operators.scopes import StarScope, SummaryScope, report_summary
from airtally.operators.selection import DISTRICT, REGION, Selection, apply_selection
from airtally.operators.view import enriched_view
from airtally.sources.scratch import materialize
from airtally.sources.star_store import open_star
from tests.builders import make_fact, make_star_schema
from tests.comparison import assert_rows_equal, rows_of

SELECTIONS = [
    Selection(),
    Selection(section="2 - Notes - old", years=[2021, 2015, 2015]),
    Selection(regions=["Region 1", "Ё", "", "Nowhere"], codes=["101", ""]),
    Selection(section="1", substances=["0330", "330"]),
]


@pytest.fixture
def first_section(golden_star):
    return StarScope(golden_star, Selection(section="1"))


def test_duplicate_dimension_keys_cause_fanout_unless_deduplicated(golden_star):
    assert enriched_view(golden_star).count() == 17
    assert enriched_view(without_fanout(golden_star)).count() == 11
    for star, tonnes in ((golden_star, 120.0), (without_fanout(golden_star), 30.0)):
        totals_df = reports.region_totals(StarScope(star, Selection(section="2")))
        assert rows_of(totals_df) == [("2", "East", tonnes, 1)]


@pytest.mark.parametrize("level, mean", [(REGION, 10.1805), (DISTRICT, 10.1755)])
def test_headline_figures(spark, golden_star, level, mean):
    scope = StarScope(golden_star).per_selection(
        Selection("1", level=level).as_table(spark)
    )
    expected = (0, 20.386, mean, 2, 3, "20.4 тыс. тонн", "10.2 тыс. тонн")
    assert_rows_equal(reports.headline_figures(scope), [expected])


def test_region_totals_exclude_facts_without_region(first_section):
    expected = [("1", "South", 109.5, 1), ("1", "North", 20251.5, 2)]
    assert_rows_equal(reports.region_totals(first_section), expected)


def test_same_name_districts_are_ranked_separately_but_merged_in_chart(first_section):
    assert rows_of(
        reports.top_districts(first_section), "district_rank", REGION, "tonnes"
    ) == [
        (1, "North", 20001.0),
        (2, "North", 250.5),
        (3, "South", 99.5),
    ]
    chart_df = reports.top_locations_by_substance(first_section, DISTRICT)
    assert rows_of(chart_df, DISTRICT, "tonnes") == [
        ("Central", 350.0),
        ("Hill", 20001.0),
    ]


def test_top_n_breaks_ties_by_name_despite_floating_point_error(spark):
    facts = [
        make_fact(oktmo_code="a", value=0.3),
        *(make_fact(oktmo_code="b", value=v) for v in (0.1, 0.2)),
    ]
    scope = StarScope(
        make_star_schema(spark, facts, locations=[(code,) * 4 for code in "ab"])
    )
    assert rows_of(reports.top_districts(scope, count=1), REGION) == [("a",)]
    assert rows_of(reports.top_regions_by_substance(scope, count=1), REGION) == [("a",)]


def test_tiny_increase_is_labelled_growth_but_counted_as_unchanged(
    first_section, golden_star
):
    labels_df = substance_labels(golden_star.substances)
    assert rows_of(
        reports.year_over_year(first_section, labels_df, change_text=True)
    ) == [
        ("1", "0330", "SO2", 2020, 2019, 100.0, 200.0, "Рост", "+100.0%"),
        ("1", "0330", "SO2", 2022, 2020, -62.5, 75.0, "Спад", "-62.5%"),
        ("1", "0337", "CO", 2020, 2019, 0.0, 10001.0, "Рост", "+0.0%"),
    ]
    assert rows_of(reports.trend_tally(first_section)) == [("1", 1, 1, 1)]


def test_detail_rows_are_rounded_half_to_even(first_section):
    detail_rows = rows_of(
        reports.detail_table(first_section, REGION), "tonnes", "kilotonnes"
    )
    assert len(detail_rows) == 7
    assert {(150.5, 0.15), (49.5, 0.05)} <= set(detail_rows)


def test_detail_statistics(first_section):
    stats_df = reports.detail_statistics(first_section, "substance_display")
    stats_df = stats_df.where(stats_df.level == REGION)
    assert rows_of(stats_df.drop("section", "level")) == [
        ("0301", 7.0, 7.0, 7.0, 7.0),
        ("CO", 20001.0, 10000.5, 10000.5, 10001.0),
        ("SO2", 350.0, 87.5, 75.0, 150.5),
    ]
    assert with_display_headers(stats_df).columns[-2:] == ["Медиана, т", "Максимум, т"]


def test_detail_table_display_headers(first_section):
    assert with_display_headers(
        reports.detail_table(first_section, DISTRICT)
    ).columns == [
        "section",
        "region",
        "municipal_district",
        "Код показателя",
        "Расшифровка кода",
        "Код вещества",
        "Вещество",
        "year",
        "Выбросы (т)",
        "Выбросы (тыс. т)",
    ]


@pytest.fixture(scope="module")
def whole_view(spark, awkward_folder):
    return materialize(enriched_view(open_star(spark, awkward_folder)), "view")


@pytest.mark.parametrize("selection", SELECTIONS)
def test_filter_pushdown_matches_filtered_view(
    spark, awkward_folder, whole_view, either_join, selection
):
    star = open_star(spark, awkward_folder)
    filtered_df = apply_selection(whole_view, selection)
    assert rows_of(enriched_view(star, selection)) == rows_of(filtered_df) != []
    for keys in (["year"], ["indicator", "substance_display", DISTRICT]):
        expected = filtered_df.groupBy("section", *keys).sum("value").collect()
        totals_df = StarScope(star, selection).totals(*keys)
        assert_rows_equal(totals_df.select("section", *keys, "tonnes"), expected)


@pytest.mark.parametrize(
    "report",
    [
        reports.region_totals,
        reports.yearly_changes,
        partial(reports.detail_table, level=DISTRICT),
    ],
)
def test_report_from_summary_matches_report_from_facts(
    spark, awkward_folder, warehouse, report
):
    star = open_star(spark, awkward_folder)
    selection = SELECTIONS[2]
    summary_df = warehouse.store("summary", report_summary(star))
    actual_df = report(SummaryScope(apply_selection(summary_df, selection)))
    assert rows_of(actual_df) == rows_of(report(StarScope(star, selection))) != []


def test_selection_rejects_invalid_arguments_that_would_silently_match_nothing():
    with pytest.raises(ValueError, match="level"):
        Selection(level="district")
    with pytest.raises(TypeError, match="regions"):
        Selection(regions="North")
