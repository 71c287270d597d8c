"""Tests for the output tables of the report job."""

import csv
import logging
import shutil
from itertools import product

import pytest

from airtally.operators.reports import main_charts
from airtally.operators.selection import DISTRICT, Selection
from airtally.plans.export import export_run, read_exported_table
from airtally.plans.report import (
    STATUS_TABLE,
    write_default_report,
    write_report,
    write_stored_reports,
)
from airtally.plans.stored_view import StoredView
from airtally.queries.reports import report_summary_table
from airtally.sources.delimited import read_delimited, write_delimited
from airtally.star import SOURCE_NAMES
from tests.builders import make_fact, make_df, make_star_schema, write_source_folder
from tests.comparison import rows_of


def get_result_row_counts(run):
    return dict(rows_of(run.contents(), "result", "row_count"))


def test_default_report_selection_and_tables(golden_star, warehouse):
    selection, run = write_default_report(golden_star, warehouse)
    assert selection == Selection(
        "1", (2022,), "region", ("East", "North", "South"), ("0301", "0330", "0337")
    )
    assert set(get_result_row_counts(run)) == {
        "selection_kpis",
        "top_regions_by_substance",
        "region_totals",
        "detail_by_region",
        "stats_by_substance",
    }
    assert set(run.output.tables) == {*get_result_row_counts(run), STATUS_TABLE}
    assert rows_of(run.output.read("region_totals")) == [(0, "South", 50.0, 1)]


def test_district_report_with_multiple_years_and_codes(golden_star, warehouse):
    selection = Selection("1", [2019, 2020], DISTRICT, codes=["101", "102"])
    assert get_result_row_counts(write_report(golden_star, selection, warehouse)) == {
        "selection_kpis": 1,
        "top_districts": 3,
        "detail_by_district": 5,
        "annual_series_by_substance": 5,
        "year_over_year": 2,
        "trend_tally": 1,
        "totals_by_code": 2,
        "annual_series_by_code": 4,
        "stats_by_substance": 2,
        "stats_by_code": 2,
    }


def test_writes_empty_tables_but_skips_empty_statistics(golden_star, warehouse):
    without_district = Selection("1", [2020, 2020], DISTRICT, substances=["0301"])
    assert get_result_row_counts(
        write_report(golden_star, without_district, warehouse)
    ) == {
        "selection_kpis": 1,
        "top_district_names_by_substance": 0,
        "top_districts": 0,
        "detail_by_district": 0,
    }


def test_unmatched_selection_warns_and_removes_stale_report(
    golden_star, warehouse, caplog
):
    for name in ("region_totals", "not_a_report"):
        warehouse.store(name, golden_star.facts)
    with caplog.at_level(logging.WARNING):
        run = write_report(golden_star, Selection(years=[1999]), warehouse)
    assert (get_result_row_counts(run), list(run.output.tables)) == (
        {},
        ["not_a_report", STATUS_TABLE],
    )
    assert rows_of(run.unmatched()) == [(0,)]
    assert "1 selection(s) match no data" in caplog.text


@pytest.mark.parametrize("copy", ["summary", "view"])
def test_reports_from_materialized_copy_do_not_need_star_tables(
    spark, golden_star, warehouse, tmp_path, copy
):
    tables = dict(zip(SOURCE_NAMES, map(rows_of, golden_star.tables().values())))
    folder = write_source_folder(tmp_path / "source", **tables)
    if copy == "summary":
        report_summary_table(spark, folder, str(warehouse.root))
    else:
        StoredView(folder, warehouse).refresh()
    shutil.rmtree(folder)

    selections_df = Selection("2", [2020, 2021]).as_table(spark, 7)
    selections_df = selections_df.union(Selection("1", [2022]).as_table(spark, 8))
    run = write_stored_reports(
        warehouse, selections_df.union(Selection("none").as_table(spark, 9))
    )
    totals_df = run.output.read("region_totals")
    assert rows_of(totals_df) == [(7, "East", 120.0, 1), (8, "South", 50.0, 1)]
    assert rows_of(run.unmatched()) == [(9,)]
    assert rows_of(main_charts(run.scope)) == [
        (7, "year", "2020", "SO2", 40.0, 0.12),
        (7, "year", "2021", "SO2", 80.0, 0.12),
        (8, "region", "South", "SO2", 50.0, 0.075),
    ]


def test_default_report_skips_empty_section_filter_and_handles_large_values(
    spark, warehouse
):
    star = make_star_schema(
        spark,
        [make_fact(section="", value=1e19), make_fact(value=1e19)],
        indicators=[("101", "Emitted")],
        locations=[("01001", "Alpha", "Central", "North")],
    )
    _, run = write_default_report(star, warehouse)
    assert rows_of(run.output.read("region_totals")) == [(0, "North", 2e19, 1)]
    assert rows_of(run.output.read("stats_by_substance"), "sum_t", "median_t") == [
        (2e19, 2e19)
    ]
    assert get_result_row_counts(run)["detail_by_region"] == 1


def test_exported_files_use_display_order_and_format(golden_star, warehouse, tmp_path):
    def read_csv_rows(name):
        texts = [
            path.read_text("utf-8") for path in sorted((tmp_path / name).glob("*.csv"))
        ]
        rows_per_file = [
            list(csv.DictReader(text.splitlines(), delimiter=";")) for text in texts
        ]
        return [row for rows in rows_per_file for row in rows]

    run = write_report(golden_star, Selection("1", [2019, 2020, 2022]), warehouse)
    export_run(run, str(tmp_path))
    changes = read_csv_rows("year_over_year")
    assert [(row["Вещество"], row["Год"], row["Изменение %"]) for row in changes] == [
        ("SO2", "2020", "+100.0%"),
        ("SO2", "2022", "-62.5%"),
        ("CO", "2020", "+0.0%"),
    ]
    assert [row["region"] for row in read_csv_rows("region_totals")] == [
        "South",
        "North",
    ]
    assert read_csv_rows("selection_kpis")[0]["total_text"] == "20.4 тыс. тонн"
    exported_df = read_exported_table(run, str(tmp_path), "region_totals")
    assert rows_of(exported_df, "line_position", "region") == [
        (1, "South"),
        (2, "North"),
    ]


def test_delimited_round_trip_preserves_text_and_row_order(spark, tmp_path):
    alphabet = ';" \\\n\r\t\0\ufeff#я'
    texts = [
        None,
        "NA",
        *("".join(chars) for n in range(4) for chars in product(alphabet, repeat=n)),
    ]
    rows = [(index // 500, text, index, text) for index, text in enumerate(texts)]
    df = make_df(spark, rows, "report int, middle string, at int, last string")
    write_delimited(
        df.repartitionByRange(7, "at").sortWithinPartitions("at"), f"{tmp_path}/t"
    )
    actual_df = read_delimited(spark, f"{tmp_path}/t", df.schema, "report").orderBy(
        "at"
    )
    assert actual_df.collect() == [(*row, row[2] % 500 + 1) for row in rows]
