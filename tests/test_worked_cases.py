"""Tests for the built-in queries on small tables, with hand-calculated expected results."""

import math
from datetime import datetime

import pytest

from airtally.queries import (
    audits,
    choices,
    loading,
    releases,
    reports,
    selections,
    territories,
    trends,
    updates,
)
from tests.builders import make_fact, make_record, write_source_folder
from tests.comparison import assert_rows_equal

# Territory "a" has two rows, in two regions; "b" and "c" are in districts with the same name.
LOCATIONS = [
    ("a", "Alpha", "Central", "North"),
    ("a", "Alpha", "Coast", "West"),
    ("b", "Beta", "Central", "North"),
    ("c", "Gamma", "Central", "South"),
    ("d", "Delta", None, "South"),
]
TABLES_WITH_LOCATIONS = {
    "stored_locations": LOCATIONS,
    "stored_indicators": [("101", "Emitted")],
    "stored_emissions": [
        make_fact(oktmo_code=code, value=value)
        for code, value in (
            ("a", 1.0),
            ("b", 2.0),
            ("c", 4.0),
            ("d", 8.0),
            (None, 16.0),
            ("b", -5.0),
        )
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. Release records are numbered in input order."""

    def run_query(query, *records, **tables):
        release_records = [
            row | {"record_no": record_no}
            for record_no, row in enumerate(records, start=1)
        ]
        return query(
            spark,
            write_source_folder(tmp_path, emission_records=release_records, **tables),
        )

    return run_query


def make_late_record(record_id, delivery_id=1, day=1, **fields):
    ids = {"record_id": record_id, "delivery_id": delivery_id}
    return make_record(**fields) | ids | {"filed_at": datetime(2025, 3, day)}


def test_cleaning_profile_takes_years_and_substances_from_clean_rows_only(run):
    result_df = run(
        releases.cleaning_profile,
        make_record(year="2019.9"),
        make_record(year="junk", substance="0330 "),
        make_record(year="1900", code=None, value="junk"),
        make_record(year="1901", value="12d"),
        make_record(year="2999", value="9999999999,0"),
        make_record(substance="CD"),
    )
    assert_rows_equal(result_df, [(6, 14, 5, 1, 2, 2019, 2019, 2)])


def test_strict_validation_deduplicates_and_checks_only_complete_records(run):
    records = [
        make_late_record(2, value="inf", substance="CD"),
        make_late_record(3, value=""),
        make_late_record(3, value=""),
        make_late_record(1),
    ]
    records += [
        make_late_record(4, 2, value="junk", code=None),
        make_late_record(5, 2, value="9999999999", year="x"),
    ]
    result_df = run(releases.strict_value_gate, late_records=records)
    assert_rows_equal(
        result_df, [(1, 3, 2, 2, "inf", False), (2, 2, 0, None, None, True)]
    )


def test_column_profile_distinguishes_null_empty_and_padded_values(run):
    units = [None, "", " т", "т", "т", "\tкг😀"]
    result_df = run(
        releases.column_profile,
        *(make_record(unit=unit, region=None) for unit in units),
    )
    assert result_df.count() == 14
    expected = [("region", 6, 0, 0, 0, None), ("unit", 1, 1, 1, 4, 4)]
    assert_rows_equal(result_df.where("column_name IN ('unit', 'region')"), expected)


def test_no_name_variant_is_selected_when_first_clean_record_has_null_name(run):
    names = [
        ("1", "b"),
        ("1", "a"),
        ("1", "c"),
        ("1", "c"),
        ("2", None),
        ("2", "x"),
        ("2", ""),
    ]
    records = [make_record(substance=code, source_type=name) for code, name in names]
    assert_rows_equal(
        run(
            releases.substance_name_variants,
            make_record(substance="1", value=None),
            *records,
        ),
        [
            ("1", "c", 2, 1, False),
            ("1", "a", 1, 2, False),
            ("1", "b", 1, 3, True),
            ("2", "x", 1, 1, False),
        ],
    )


def test_description_counts_include_null_descriptions_and_exclude_empty_codes(run):
    records = [
        make_record(),
        make_record(),
        make_record(indicator=None),
        make_record(code=""),
        make_record(value=None),
    ]
    result_df = run(releases.code_indicator_counts, *records)
    assert_rows_equal(result_df, [("101", "Emitted", 2), ("101", None, 1)])


def test_duplicate_measurements_are_compared_by_parsed_value(run):
    records = [
        make_record(year="2019"),
        *(make_record(value=text) for text in ("1,5", "1.50", "0", "-0")),
    ]
    result_df = run(
        releases.repeated_measurements, *records, *[make_record(oktmo_code=None)] * 2
    )
    assert_rows_equal(
        result_df, [("1", "101", "0330", "01001", 2020, 4, 2, 2, 0.0, 1.5)]
    )


def test_null_level_is_grouped_separately_but_not_flagged_as_mixed(run):
    records = [
        make_record(),
        make_record(value="-3"),
        make_record(unit="kg"),
        make_record(location_level=None),
    ]
    assert_rows_equal(
        run(releases.unit_and_level_mix, *records).drop("section", "code"),
        [
            ("t", "m", 2, -2.0, 0.5, True, False),
            ("kg", "m", 1, 1.0, 0.25, True, False),
            ("t", None, 1, 1.0, 0.25, True, False),
        ],
    )


def test_kilograms_are_converted_and_unknown_units_default_to_tonnes(run):
    records = [
        make_record(),
        make_record(unit=" КГ", value="500"),
        make_record(unit=None),
        make_record(value="-1"),
    ]
    result_df = run(releases.unit_corrected_totals, *records)
    assert_rows_equal(result_df, [("1", "0330", 2020, 1, 1, 502.0, 2.5)])


def test_release_diff_compares_counts_and_exact_sums_and_matches_null_keys(run):
    facts = [make_fact(year=None, value=value) for value in (0.1, 0.2)]
    facts += [
        make_fact(value=2.0),
        make_fact(year=2018, value=-1.0),
        make_fact(year=2017, value=math.nan),
    ]
    records = (
        [make_record(year="?", value="0,15")] * 2
        + [make_record()] * 2
        + [make_record(year="2021")]
    )
    result_df = run(releases.release_diff, *records, stored_emissions=facts)
    assert_rows_equal(
        result_df.select(result_df.columns[4:]),
        [
            (2018, "removed", 1, 0, -1.0, None),
            (2020, "changed", 1, 2, 2.0, 2.0),
            (2021, "added", 0, 1, None, 1.0),
        ],
    )


def test_dated_totals_use_first_names_per_year_even_from_zero_value_records(run):
    result_df = run(
        loading.dated_district_totals,
        make_record(section="2", municipal_district="Old", value="0"),
        make_record(municipal_district="Typo", value="2"),
        make_record(oktmo_code="other", municipal_district="Old", value="4"),
        make_record(year="2021", municipal_district="New", value="8"),
    )
    assert_rows_equal(
        result_df,
        [("1", 2020, "North", "Old", 2, 6.0), ("1", 2021, "North", "New", 1, 8.0)],
    )


def test_correction_replaces_all_rows_with_same_key_in_restated_total(run):
    facts = [
        make_fact(),
        make_fact(),
        make_fact(oktmo_code=None, value=10.0),
        make_fact(year=2019),
    ]
    records = [
        make_late_record(1, day=5, value="0"),
        make_late_record(2, day=4, value="50"),
        make_late_record(3, code="new", value="7"),
    ]
    result_df = run(
        updates.restate_annual_totals, stored_emissions=facts, late_records=records
    )
    assert_rows_equal(result_df, [("1", "0330", 2020, 1, 1, 12.0, 17.0)])


def test_orphan_check_ignores_null_fact_and_dimension_keys(run):
    result_df = run(
        audits.orphan_keys,
        stored_emissions=[
            make_fact(),
            make_fact(value=-3.0),
            make_fact(oktmo_code=None, substance="330"),
        ],
        stored_indicators=[("101", None)],
        stored_substances=[("0330", None)],
        stored_locations=[(None, "Alpha", None, None)],
    )
    assert_rows_equal(
        result_df,
        [("stored_locations", "01001", 2, -2.0), ("stored_substances", "330", 1, 1.0)],
    )


def test_totals_without_fanout_count_each_fact_once_under_min_region_name(run):
    assert_rows_equal(
        run(audits.region_totals_without_fanout, **TABLES_WITH_LOCATIONS).drop(
            "section"
        ),
        [
            (None, 16.0, 16.0),
            ("North", 3.0, 3.0),
            ("South", 12.0, 12.0),
            ("West", 0.0, 1.0),
        ],
    )


def test_unattributed_tonnes_categories_can_overlap(run):
    result_df = run(audits.unattributed_tonnes, **TABLES_WITH_LOCATIONS)
    assert_rows_equal(result_df, [("1", 32.0, 16.0, 24.0, 0.0, 0.0, 16.0, 8.0)])


def test_finds_district_names_shared_across_regions(run):
    assert_rows_equal(
        run(audits.namesake_districts, **TABLES_WITH_LOCATIONS),
        [
            ("1", "Central", "North", 3.0, 2, 7.0),
            ("1", "Central", "South", 4.0, 2, 7.0),
        ],
    )


def test_rollup_depth_distinguishes_null_locations_from_subtotals(run):
    result_df = run(territories.geography_rollup, **TABLES_WITH_LOCATIONS).drop(
        "section", "year"
    )
    assert_rows_equal(
        result_df.groupBy("depth").sum("tonnes"), [(depth, 32.0) for depth in range(4)]
    )
    assert_rows_equal(
        result_df.where("depth < 3 AND coalesce(region, 'South') = 'South'").drop(
            "municipal_formation"
        ),
        [
            (0, None, None, 32.0, None),
            (1, None, None, 16.0, 0.5),
            (1, "South", None, 12.0, 0.375),
            (2, None, None, 16.0, 1.0),
            (2, "South", None, 8.0, 2 / 3),
            (2, "South", "Central", 4.0, 1 / 3),
        ],
    )


def test_sum_by_district_separates_shared_names_and_excludes_null_districts(run):
    assert_rows_equal(
        run(reports.sum_by_district, **TABLES_WITH_LOCATIONS).drop("section"),
        [("North", "Central", 3.0), ("South", "Central", 4.0), ("West", "Coast", 1.0)],
    )


def test_substances_with_same_label_form_one_series(run):
    tables = {
        "stored_emissions": [
            make_fact(substance=code, oktmo_code="b") for code in "123"
        ],
        "stored_substances": [("1", "Soot"), ("2", "Soot")],
        "stored_locations": LOCATIONS,
    }
    result_df = run(reports.sum_by_location_substance, **tables)
    assert_rows_equal(
        result_df, [("1", "North", "3", 1.0), ("1", "North", "Soot", 2.0)]
    )
    for chart_query in (
        reports.top_regions_by_substance,
        reports.annual_series_by_substance,
    ):
        assert_rows_equal(
            run(chart_query, **tables).select("series_count"), [(2,), (2,)]
        )


def test_top_territory_share_denominator_includes_territories_beyond_limit(run):
    codes = [f"{number:02d}" for number in range(16)]
    result_df = run(
        territories.top_territories_per_region,
        stored_emissions=[
            make_fact(oktmo_code=code) for code in [*codes, *["15"] * 4, "unknown"]
        ],
        stored_locations=[(code, None, None, "North") for code in codes],
    )
    expected = [
        ("15", 1, 5.0, 0.25),
        *((codes[i], i + 2, 1.0, 0.05) for i in range(14)),
    ]
    assert_rows_equal(result_df.drop("section", "year", "region"), expected)


def test_year_over_year_skips_missing_years_and_sums_codes_at_gram_precision(run):
    measurements = [
        (2015, "1", 0.6),
        (2018, "1", 0.1),
        (2018, "2", 0.2),
        (2019, "1", 0.3),
        (2020, "1", 0),
    ]
    facts = [
        make_fact(year=year, code=code, value=value)
        for year, code, value in measurements
    ]
    result_df = run(trends.territory_year_over_year, stored_emissions=facts)
    assert_rows_equal(
        result_df.select(result_df.columns[3:]),
        [
            (2018, 2015, 0.3, 0.6, -50.0, "Спад"),
            (2019, 2018, 0.3, 0.3, 0.0, "Без изменений"),
        ],
    )


def test_regional_changes_include_added_and_removed_regions(run):
    values_by_year = {
        2018: {"A": 5.0, "B": 9.0, "C": 1.0, "E": 1.0},
        2020: {"B": 9.0, "C": 3.0, "D": 5.0},
    }
    result_df = run(
        trends.largest_regional_changes,
        stored_emissions=[
            make_fact(year=year, oktmo_code=code, value=value)
            for year, values in values_by_year.items()
            for code, value in values.items()
        ],
        stored_locations=[(code, None, None, code) for code in "ABCDE"],
    )
    expected = [("A", -5.0, 1), ("D", 5.0, 2), ("C", 2.0, 3)]
    assert_rows_equal(result_df, [("1", "0330", 2020, 2018, *row) for row in expected])


def test_lineage_totals_sum_values_and_count_distinct_codes(run):
    code_years = [
        ("old", 2019),
        ("old", 2020),
        ("recoded", 2020),
        ("recoded", 2020),
        ("alone", 2020),
    ]
    result_df = run(
        territories.lineage_annual_totals,
        stored_emissions=[
            make_fact(oktmo_code=code, year=year) for code, year in code_years
        ],
        stored_locations=[
            (code, "Alpha", "Central", "North") for code in ("old", "recoded")
        ],
    )
    expected = [("alone", 2020, 1, 1.0), ("old", 2019, 1, 1.0), ("old", 2020, 2, 3.0)]
    assert_rows_equal(result_df.drop("section", "substance"), expected)


def test_options_include_only_reportable_substances_and_omit_codes_without_catalog(run):
    tables = {
        "stored_emissions": [
            *(make_fact(substance=code) for code in "123"),
            make_fact(substance="4", value=0),
        ],
        "stored_substances": [("1", "Soot"), ("2", "Soot"), ("3", ""), ("4", "Ash")],
        "stored_indicators": [("", "Nameless")],
    }
    result_df = run(choices.substance_options, **tables)
    assert_rows_equal(result_df, [("3", "3", 1), ("1", "Soot", 2), ("2", "Soot", 3)])
    result_df = run(choices.label_lookup, **tables)
    assert_rows_equal(
        result_df, [("substance", "3", "3", 1), ("substance", "Soot", "2", 2)]
    )


def test_empty_filters_match_all_rows_and_duplicate_entries_do_not_duplicate_rows(run):
    saved_selections = [
        (1, "", [], "region"),
        (2, "1", [2020, 2020, None], "region", ["West", "north"]),
        (3, "10", None, "region"),
    ]
    result_df = run(
        selections.selected_rows,
        report_selections=saved_selections,
        **TABLES_WITH_LOCATIONS,
    )
    assert_rows_equal(
        result_df.groupBy("selection_id").sum("value"), [(1, 32.0), (2, 1.0)]
    )


def test_lookups_use_max_value_by_code_point_and_preserve_duplicates(run):
    facts = [
        make_fact(section="10", year=2021),
        *[make_fact(section="9", year=None, value=-1.0)] * 2,
    ]
    result_df = run(
        loading.fact_lookups,
        stored_emissions=[row | {"oktmo_code": None} for row in facts],
    )
    expected = [("year", 1.0), ("section", -2.0), ("code", -1.0), ("substance", -1.0)]
    assert_rows_equal(result_df.groupBy("lookup").sum("value"), expected)
