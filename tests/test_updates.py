"""Tests for late-arriving records and partial reloads."""

from datetime import datetime

import pytest

from airtally.operators.scopes import report_summary
from airtally.plans.load import Release, load_release
from airtally.plans.summary import SUMMARY, store_summary
from airtally.plans.update import (
    apply_late_records,
    publish_late_returns,
    reload_recent_years,
)
from airtally.plans.validate import validate_folder
from airtally.schemas import LATE_SCHEMA
from airtally.sources.star_store import open_star
from airtally.star import FACTS
from tests.builders import make_df, make_line, make_record, write_export
from tests.comparison import rows_of


@pytest.fixture
def loaded(spark, warehouse, tmp_path):
    lines = [make_line(year=year) for year in ("2019", "2020", "2020", "2021", "junk")]
    release = Release.from_exports(spark, write_export(tmp_path / "old.csv", *lines))
    load_release(release, warehouse, validate=False)
    return warehouse


def make_delivery_df(spark, *filings):
    rows = [
        make_record(**fields)
        | {"record_id": record_id, "filed_at": day and datetime(2025, 3, day)}
        for record_id, day, fields in filings
    ]
    return make_df(spark, rows, LATE_SCHEMA)


def read_yearly_values(warehouse):
    return rows_of(warehouse.read(FACTS), "year", "value")


def list_partition_files(warehouse, year):
    return [
        path for path in warehouse.read(FACTS).inputFiles() if f"year={year}" in path
    ]


def test_latest_filing_replaces_all_rows_with_same_key(spark, loaded):
    original_files = list_partition_files(loaded, 2019)
    late_df = make_delivery_df(
        spark,
        (1, 5, {"value": "10"}),
        (2, 5, {"value": "20"}),
        (3, 4, {"value": "30"}),
        (4, None, {"value": "40"}),
        (5, 9, {"value": "9999999999"}),
        (6, 9, {"value": "60", "year": None}),
    )
    for _ in range(2):
        assert apply_late_records(loaded, late_df) == [2020]
        assert read_yearly_values(loaded) == [
            (None, 1.0),
            (2019, 1.0),
            (2020, 20.0),
            (2021, 1.0),
        ]
    assert list_partition_files(loaded, 2019) == original_files != []


def test_out_of_order_filing_does_not_overwrite_newer_value(spark, loaded):
    apply_late_records(loaded, make_delivery_df(spark, (1, 5, {"value": "10"})))
    apply_late_records(
        loaded,
        make_delivery_df(spark, (2, 4, {"value": "20"}), (3, 4, {"year": "2022"})),
    )
    assert read_yearly_values(loaded)[2:] == [(2020, 10.0), (2021, 1.0), (2022, 1.0)]


def test_late_records_insert_dimension_rows_without_updating_existing_ones(
    spark, loaded
):
    new_fields = {
        "code": "7",
        "substance": "7",
        "source_type": "New",
        "oktmo_code": "7",
    }
    late_df = make_delivery_df(
        spark, (1, 1, {"source_type": "Renamed"}), (2, 1, new_fields)
    )
    for _ in range(2):
        apply_late_records(loaded, late_df)
    star = open_star(spark, str(loaded.root))
    assert rows_of(star.substances) == [("0330", "SO2"), ("7", "New")]
    assert (star.indicators.count(), star.locations.count()) == (2, 2)
    assert validate_folder(spark, str(loaded.root)).warnings == []


def test_reload_replaces_only_recent_years_with_clean_records(spark, loaded, tmp_path):
    original_files = list_partition_files(loaded, 2019)
    lines = [
        make_line(year="2019", value="5", code="too old"),
        make_line(year="2020", value="5", code="new"),
        make_line(year="2021", value="9999999999"),
    ]
    release = Release.from_exports(spark, write_export(tmp_path / "new.csv", *lines))
    for _ in range(2):
        assert reload_recent_years(loaded, release, since=2020) == [2020]
        assert read_yearly_values(loaded) == [
            (None, 1.0),
            (2019, 1.0),
            (2020, 5.0),
            (2021, 1.0),
        ]
    assert list_partition_files(loaded, 2019) == original_files != []
    assert rows_of(open_star(spark, str(loaded.root)).indicators, "code") == [
        ("101",),
        ("new",),
    ]


def test_reload_preserves_filing_history_of_older_years(spark, loaded, tmp_path):
    apply_late_records(
        loaded, make_delivery_df(spark, (1, 20, {"year": "2019", "value": "10"}))
    )
    release = Release.from_exports(
        spark, write_export(tmp_path / "new.csv", make_line(year="2021"))
    )
    reload_recent_years(loaded, release, since=2021)
    apply_late_records(
        loaded, make_delivery_df(spark, (2, 1, {"year": "2019", "value": "99"}))
    )
    assert read_yearly_values(loaded)[1] == (2019, 10.0)


def test_summary_matches_rebuild_after_each_update(spark, loaded, tmp_path):
    def read_and_verify_summary():
        stored_df = loaded.read(SUMMARY)
        assert rows_of(stored_df) == rows_of(
            report_summary(open_star(spark, str(loaded.root)))
        )
        return rows_of(stored_df, "year", "region", "tonnes")

    def list_2019_summary_files():
        return [
            path for path in loaded.read(SUMMARY).inputFiles() if "year=2019" in path
        ]

    store_summary(open_star(spark, str(loaded.root)), loaded)
    original_files = list_2019_summary_files()
    update_result = publish_late_returns(
        loaded, make_delivery_df(spark, (1, 1, {"value": "0"}))
    )
    assert (update_result.years, update_result.validation.warnings) == ([2020], [])
    assert read_and_verify_summary() == [
        (year, "North", 1.0) for year in (None, 2019, 2021)
    ]
    assert list_2019_summary_files() == original_files != []

    region_change_df = make_delivery_df(
        spark, (2, 1, {"year": "2021", "region": "South"})
    )
    for _ in range(2):
        publish_late_returns(loaded, region_change_df)
        assert read_and_verify_summary() == [
            (y, r, 1.0) for y in (None, 2019, 2021) for r in ("North", "South")
        ]

    release = Release.from_exports(
        spark, write_export(tmp_path / "new.csv", make_line(value="7"))
    )
    load_release(release, loaded, validate=False)
    assert read_and_verify_summary() == [(2020, "North", 7.0)]
