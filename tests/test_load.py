"""Tests for the full load, failure recovery, and the materialized view built on it."""

import json
import logging
from dataclasses import replace
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from airtally.plans import stored_view
from airtally.plans.load import (
    Release,
    UnparseableValueError,
    load_exports,
    load_release,
)
from airtally.plans.main_chart import main_chart_from_exports
from airtally.plans.stored_view import StoredView
from airtally.plans.summary import CODE_LABELS, SUBSTANCE_LABELS
from airtally.queries import loading
from airtally.sources.star_store import open_star
from airtally.sources.warehouse import Warehouse
from airtally.star import FACTS
from tests.builders import make_line, write_export
from tests.comparison import assert_rows_equal, rows_of


def contents(star):
    return [rows_of(table) for table in star.tables().values()]


def load_lines(warehouse, path, *lines, **options):
    release = Release.from_exports(warehouse.spark, write_export(path, *lines))
    return load_release(release, warehouse, **{"validate": False, **options})


def test_summary_reports_record_and_table_counts(golden_load, golden_file):
    summary = json.loads(json.dumps(golden_load.as_dict()))
    assert summary["outcomes"] == {
        "clean": 13,
        "missing_required": 3,
        "sentinel": 1,
        "excluded_substance": 2,
    }
    assert list(summary["row_counts"].values()) == [13, 4, 3, 7]
    assert (summary["total_records"], summary["status"]) == (27, "COMPLETED")
    assert (summary["input_path"], summary["years"]) == (
        golden_file,
        [2019, 2020, 2021, 2022],
    )


def test_fresh_load_validates_without_warnings(golden_load):
    tables = golden_load.validation.tables
    assert list(tables) == [
        "air_emissions",
        "indicator_codes",
        "location_codes",
        "substance_types",
    ]
    assert [len(table["sample"]) for table in tables.values()] == [2, 2, 2, 2]
    assert golden_load.validation.warnings == []


def test_substance_name_comes_from_first_record(golden_star):
    assert rows_of(golden_star.substances) == [
        ("0301", None),
        ("0330", "SO2"),
        ("0337", "CO"),
    ]


def test_dimensions_are_stored_in_key_order_with_nulls_last(golden_star):
    files = sorted(golden_star.locations.inputFiles())
    codes = [
        code for path in files for code in pq.read_table(path)["oktmo_code"].to_pylist()
    ]
    assert codes == ["01001", "01002", "02001", "02002", "03001", "03001", None]


def test_load_overwrites_all_tables_and_is_idempotent(
    spark, warehouse, tmp_path, golden_file, golden_star
):
    load_lines(
        warehouse,
        tmp_path / "old.csv",
        make_line(code="old", substance="old", year="1990"),
    )
    for _ in range(2):
        summary = load_exports(spark, golden_file, str(warehouse.root), validate=False)
        assert (summary.total_records, summary.validation) == (27, None)
        assert contents(open_star(spark, str(warehouse.root))) == contents(golden_star)


def test_strict_load_fails_on_unparseable_value_before_writing(warehouse, tmp_path):
    with pytest.raises(UnparseableValueError, match="12d"):
        load_lines(warehouse, tmp_path / "a.csv", make_line(), make_line(value="12d"))
    assert not warehouse.root.exists()


def test_lenient_load_drops_unparseable_values(warehouse, tmp_path):
    summary = load_lines(
        warehouse, tmp_path / "a.csv", make_line(), make_line(value="12d"), strict=False
    )
    assert (summary.outcomes["bad_value"], warehouse.read(FACTS).count()) == (1, 1)


@pytest.mark.parametrize("last_table", ["air_emissions", "substance_types"])
def test_interrupted_load_preserves_existing_tables_and_can_be_restarted(
    spark, warehouse, tmp_path, golden_file, golden_star, last_table
):
    def interrupt_load(table):
        if table == last_table:
            raise KeyboardInterrupt

    load_lines(warehouse, tmp_path / "old.csv", make_line(code="old"))
    snapshot_before = warehouse.snapshot()
    release = Release.from_exports(spark, golden_file)
    with pytest.raises(KeyboardInterrupt):
        load_release(release, warehouse, on_written=interrupt_load)
    assert warehouse.snapshot() == snapshot_before

    load_release(release, warehouse, validate=False)
    assert contents(open_star(spark, str(warehouse.root))) == contents(golden_star)


def test_failed_read_is_retried_twice(spark, warehouse, tmp_path, golden_file):
    valid, missing = (
        Release.from_exports(spark, p) for p in (golden_file, str(tmp_path / "none"))
    )

    def make_release(*attempts):
        remaining = iter(attempts)
        return replace(valid, read=lambda: next(remaining).read())

    with pytest.raises(AnalysisException):
        load_release(
            make_release(missing, missing, missing, valid), warehouse, retry_delay=0
        )
    summary = load_release(
        make_release(missing, missing, valid), warehouse, retry_delay=0, validate=False
    )
    assert summary.total_records == 27


def test_failed_write_is_not_retried(spark, warehouse, golden_file):
    written_tables = []

    def fail_write(table):
        written_tables.append(table)
        raise OSError("The disk is full")

    with pytest.raises(OSError):
        load_release(
            Release.from_exports(spark, golden_file),
            warehouse,
            retry_delay=0,
            on_written=fail_write,
        )
    assert written_tables == [FACTS]


def test_load_reports_headers_and_tolerates_malformed_lines(spark, warehouse, tmp_path):
    for name, header in (("a", "year;value"), ("b", "value;year"), ("c", "value;year")):
        write_export(
            tmp_path / "in" / name, make_line(), ";" * 30_000, "\t", header=header
        )
    summary = load_exports(
        spark, str(tmp_path / "in"), str(warehouse.root), validate=False
    )
    assert [
        (entry["names"], entry["files"], entry["first_file"][-1])
        for entry in summary.headers
    ] == [
        (["value", "year"], 2, "b"),
        (["year", "value"], 1, "a"),
    ]
    assert summary.outcomes == {"clean": 3, "missing_required": 3}


def test_empty_export_loads_with_warnings(warehouse, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        summary = load_lines(warehouse, tmp_path / "a.csv", validate=True)
    assert (summary.total_records, summary.status) == (0, "COMPLETED")
    assert "air_emissions is empty" in caplog.messages


def test_builds_main_chart_from_exports(spark, golden_file, tmp_path):
    chart_df = main_chart_from_exports(spark, golden_file, str(tmp_path))
    assert rows_of(chart_df) == [("1", 2022, "South", 1, "SO2", 50.0)]


def test_stored_view_refreshes_on_demand_or_after_one_hour(spark, warehouse, tmp_path):
    now = 0
    view = StoredView(
        str(warehouse.root), Warehouse(spark, str(tmp_path / "v")), clock=lambda: now
    )

    def load(name):
        load_lines(
            warehouse,
            tmp_path / f"{name}.csv",
            make_line(source_type=name, indicator=name),
        )

    def read_labels():
        labels = [
            view.read(name).first().label for name in (SUBSTANCE_LABELS, CODE_LABELS)
        ]
        return [view.read().first().substance_display, *labels]

    load("a")
    assert read_labels() == ["a", "a", "101 - a"]
    load("b")
    assert read_labels() == ["a", "a", "101 - a"]
    view.refresh()
    load("c")
    now = 3600
    assert read_labels() == ["b", "b", "101 - b"]
    now = 3601
    assert read_labels() == ["c", "c", "101 - c"]


def test_slow_view_build_does_not_trigger_rebuild(golden_load, warehouse, monkeypatch):
    builds = []

    def slow_write_labels(revision, star):
        builds.append(revision)

    monkeypatch.setattr(stored_view, "write_labels", slow_write_labels)
    view = StoredView(
        golden_load.target_path, warehouse, clock=lambda: 7200 * len(builds)
    )
    for _ in range(3):
        view.read()
    assert len(builds) == 1


def test_stale_view_is_unchanged_regardless_of_load_duration(
    spark, small_folder, monkeypatch
):
    fake_clock = partial(next, count(step=7200))
    monkeypatch.setattr(loading, "StoredView", partial(StoredView, clock=fake_clock))
    sizes = loading.refresh_enriched_view(spark, small_folder)
    first, stale = (
        sizes.where(sizes.stage == stage).drop("stage") for stage in ("first", "stale")
    )
    assert_rows_equal(stale, first.collect())
