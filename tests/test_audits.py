"""Tests for table validation and place name audits."""

import json
import unicodedata

from airtally.operators import integrity, place_names
from airtally.operators.cleaning import clean_records
from airtally.plans.validate import validate_folder, validate_tables
from airtally.schemas import text_schema
from airtally.sources.star_store import shallow_clone_source_star
from airtally.sources.tables import table_path
from airtally.star import WAREHOUSE_NAMES
from tests.builders import (
    make_fact,
    make_facts_df,
    make_record,
    make_release_df,
    make_star_schema,
    write_parquet,
    write_source_folder,
)
from tests.comparison import rows_of


def test_null_dimension_key_masks_orphan_keys_only_in_legacy_not_in_count(spark):
    star = make_star_schema(
        spark,
        [make_fact(oktmo_code=code) for code in ("a", "z", "z", None)],
        indicators=[("101", None)],
        locations=[("a", None, None, None), (None, None, None, None)],
    )
    validation = validate_tables(star.tables(), star.names)
    location_stats = validation.tables["location_codes"]
    assert (location_stats["missing_keys"], location_stats["missing_keys_not_in"]) == (
        1,
        0,
    )
    assert validation.warnings == [
        "location_codes lacks 1 key(s) that facts use",
        "substance_types is empty",
        "substance_types lacks 1 key(s) that facts use",
    ]


def test_validation_reports_columns_from_stored_schema(spark, tmp_path):
    folder = write_source_folder(tmp_path)
    write_parquet(
        table_path(folder, "stored_indicators"), [], text_schema("note", "code")
    )
    assert (
        validate_folder(spark, folder).tables["stored_indicators"]["column_names"]
        == "note,code"
    )


def test_validation_covers_all_warehouse_tables(spark, small_folder, warehouse):
    shallow_clone_source_star(warehouse, small_folder).store("extra", spark.range(3))
    table_stats = validate_folder(spark, str(warehouse.root)).tables
    assert list(table_stats) == sorted([*WAREHOUSE_NAMES, "extra"])
    assert (
        table_stats["extra"]["row_count"],
        table_stats["extra"]["missing_keys"],
    ) == (3, None)


def test_table_samples_are_first_rows_sorted_by_all_columns(golden_star):
    samples = rows_of(integrity.table_samples(golden_star))
    for name, table_df in golden_star.tables().items():
        sorted_rows = sorted(
            table_df.collect(),
            key=lambda row: [(value is None, value) for value in row],
        )
        actual = [
            json.loads(sample) for table_name, sample in samples if table_name == name
        ]
        assert actual == [row.asDict() for row in sorted_rows[:2]]


def test_as_of_join_matches_one_territory_name_per_fact_year(spark):
    year_names = [
        ("2010", "Old"),
        ("2012", "Old"),
        ("2014", "New"),
        ("2014", "Old"),
        ("2016", "Old"),
    ]
    raw_df = make_release_df(
        spark,
        *(
            make_record(year=year, municipal_formation=name)
            for year, name in year_names
        ),
    )
    history_df = place_names.territory_name_history(clean_records(raw_df))
    assert rows_of(history_df, "from_year", "to_year") == [
        (2010, 2013),
        (2014, 2015),
        (2016, None),
    ]

    facts_df = make_facts_df(
        spark, [make_fact(year=year) for year in (2009, 2013, 2014, 2030)]
    )
    actual = rows_of(
        place_names.join_names_as_of_year(facts_df, history_df),
        "year",
        "municipal_formation",
    )
    assert actual == [(2009, None), (2013, "Old"), (2014, "New"), (2030, "Old")]


def test_spelling_variants_differ_only_by_case_whitespace_or_unicode_form(spark):
    canonical = "Ёлочный край"
    variants = [
        canonical.upper(),
        f" {canonical} ",
        "Ёлочный  край",
        unicodedata.normalize("NFD", canonical),
    ]
    regions = [canonical, canonical, *variants, "Елочный край", None]
    star = make_star_schema(
        spark,
        locations=[
            (str(i), canonical, None, region) for i, region in enumerate(regions)
        ],
    )
    assert rows_of(place_names.spelling_variants(star.locations)) == sorted(
        [
            ("region", canonical, 2, canonical, 5),
            *(("region", name, 1, canonical, 5) for name in variants),
        ]
    )
