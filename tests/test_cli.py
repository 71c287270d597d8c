"""End-to-end CLI tests, from loading export files to generating reports."""

import json

import pytest

from airtally.cli import main
from airtally.queries.directory import QUERY_REGISTRY
from airtally.schemas import LATE_SCHEMA, RELEASE_SCHEMA
from airtally.sources.tables import table_path
from airtally.streaming.ingest import read_ingested_facts
from tests.builders import (
    make_fact,
    make_line,
    make_record,
    write_export,
    write_parquet,
    write_source_folder,
)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_load_update_and_query(run, golden_file, tmp_path):
    warehouse_path = tmp_path / "star"
    assert json.loads(run("load", golden_file, warehouse_path))["total_records"] == 27

    late_path = write_parquet(
        tmp_path / "late", [make_record(record_id=1, year="2030")], LATE_SCHEMA
    )
    assert json.loads(run("merge", late_path, warehouse_path)) == {
        "rewritten_years": [2030]
    }
    recent_path = write_export(
        tmp_path / "recent.csv", make_line(year="2030", value="77")
    )
    assert json.loads(run("reload", recent_path, warehouse_path, "--since", 2023)) == {
        "replaced_years": [2030]
    }

    assert "77.0" in run(
        "sql", warehouse_path, "SELECT sum(value) FROM air_emissions WHERE year = 2030"
    )
    assert json.loads(run("validate", warehouse_path))["warnings"] == []
    assert json.loads(run("show", warehouse_path))["version"] == 3
    assert len(json.loads(run("unused", warehouse_path))) == 7
    assert (
        json.loads(run("publish", late_path, warehouse_path))["validation"]["warnings"]
        == []
    )
    assert "report_summary" in run("show", warehouse_path)


def test_report_filters_by_selected_labels(run, golden_load, tmp_path):
    warehouse_path = golden_load.target_path
    assert "201 - New name; Old name" in run("options", warehouse_path)
    run(
        "report",
        warehouse_path,
        tmp_path,
        "--code-labels",
        "201 - New name; Old name",
        "--count-once",
    )
    stdout = run("show", tmp_path, "stats_by_code", "--headers")
    assert "Сумма, т" in stdout and "30.0" in stdout

    run("export", tmp_path, "stats_by_code", tmp_path / "csv")
    (csv_path,) = (tmp_path / "csv").glob("*.csv")
    assert csv_path.read_text(encoding="utf-8").splitlines() == [
        "selection_id;level;Код показателя;Сумма, т;Среднее, т;Медиана, т;Максимум, т",
        "0;region;201;30.0;15.0;15.0;20.0",
    ]


def test_long_label_is_not_truncated_and_selects_only_its_code(run, capsys, tmp_path):
    folder = write_source_folder(
        tmp_path / "tables",
        stored_emissions=[
            make_fact(code=f"{code:04d}", value=1000.0 * code)
            for code in range(1, 1201)
        ],
        stored_indicators=[("1200", "long " * 40)],
    )
    _, label, position = run("options", folder).splitlines()[-2].split("\t")
    assert (len(label), position) == (207, "1200")
    run("summarize", folder, tmp_path / "summary")
    for source_args in ([folder], ["--stored", tmp_path / "summary"]):
        assert "1,200.0 тыс." in run(
            "report", *source_args, tmp_path / "out", "--code-labels", label
        )
    assert (
        main(["report", folder, str(tmp_path / "out"), "--code-labels", label[:80]])
        == 1
    )
    assert "No code has" in capsys.readouterr().err


def test_show_prints_sorted_rows(spark, run, warehouse):
    totals_df = spark.range(50).selectExpr(
        "0 AS selection_id", "id AS region", "50 - id AS position"
    )
    warehouse.store("region_totals", totals_df)
    assert "|49 " in run("show", warehouse.root, "region_totals", "--rows", 1)


def test_registered_queries_run_on_loaded_warehouse(run, golden_load, tmp_path):
    assert "location_codes" in run(
        "query", golden_load.target_path, "join_fanout_audit"
    )
    run("query", golden_load.target_path, "reporting_gaps", "--output", tmp_path)
    assert "02001" in run("show", tmp_path, "reporting_gaps")


def test_adopt_and_report_accept_flat_source_folder(run, small_folder, tmp_path):
    run("adopt", small_folder, tmp_path / "star")
    run("refresh-view", tmp_path / "star", tmp_path / "view")
    assert "enriched_view" in run("show", tmp_path / "view")
    selections_path = table_path(small_folder, "report_selections")
    assert "trend_tally" in run(
        "report", small_folder, tmp_path / "reports", "--saved", selections_path
    )


def test_streams_late_arriving_records(run, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    write_parquet(input_dir / "a", [make_record(record_id=1, value="77")], LATE_SCHEMA)
    run("watch-corrections", input_dir, output_dir)
    assert json.loads(run("settle-corrections", output_dir)) == {
        "rewritten_years": [2020]
    }
    assert "77.0" in run("corrections", output_dir)
    run("watch-intake", input_dir, output_dir)
    assert "clean" in run("show", output_dir, "daily_intake")


def test_streams_exports_and_quarantines_invalid_records(spark, run, tmp_path):
    input_dir = tmp_path / "inbox"
    write_export(input_dir / "a.csv", make_line(), make_line(value="junk"))
    run("watch-exports", input_dir, tmp_path / "out")
    assert read_ingested_facts(spark, str(tmp_path / "out")).count() == 1
    assert json.loads(run("quarantine", input_dir, tmp_path / "held")) == {
        "bad_value": 1
    }


def test_streams_release_into_region_totals(run, golden_load, tmp_path):
    write_parquet(tmp_path / "inbox" / "a", [make_record(record_no=1)], RELEASE_SCHEMA)
    run("watch-totals", tmp_path / "inbox", golden_load.target_path, tmp_path / "out")
    assert "North" in run("show", tmp_path / "out", "region_totals")


def test_expected_failures_exit_with_error_message(spark, capsys, tmp_path):
    invalid_export_path = write_export(tmp_path / "a.csv", make_line(value="junk"))
    assert main(["load", invalid_export_path, str(tmp_path / "star")]) == 1
    assert "unparseable" in capsys.readouterr().err
    assert main(["validate", str(tmp_path / "star")]) == 1
    assert "neither a warehouse" in capsys.readouterr().err


def test_readme_lists_all_registered_queries(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERY_REGISTRY if f"`{name}`" not in readme] == []
