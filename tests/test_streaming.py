"""Tests for streaming jobs across batches, restarts and replays. Invalid values are synthetic."""

import shutil
from collections import Counter
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from airtally.schemas import LATE_SCHEMA, RELEASE_SCHEMA
from airtally.streaming import ingest, intake, latest_values, region_totals
from airtally.streaming.runner import read_record_stream
from tests.builders import (
    make_line,
    make_record,
    make_star_schema,
    write_export,
    write_parquet,
)
from tests.comparison import rows_of


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def delete_last_commit(tmp_path):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    (commits_dir,) = tmp_path.glob("*/checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in list(commits_dir.iterdir()):
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def make_filing(record_id, day, hour=12, **fields):
    filed_at = day and datetime(2025, 3, day, hour, tzinfo=timezone.utc)
    return make_record(**fields) | {"record_id": record_id, "filed_at": filed_at}


def test_ingests_each_file_once_and_quarantines_invalid_records(spark, inbox, tmp_path):
    target = str(tmp_path / "target")

    def run_ingest():
        ingest.start_file_ingest(
            spark, str(inbox), target, files_per_batch=1
        ).awaitTermination()
        return [
            value
            for (value,) in rows_of(ingest.read_ingested_facts(spark, target), "value")
        ]

    assert run_ingest() == []
    write_export(
        inbox / "a.csv",
        make_line(),
        make_line(value="12d"),
        make_line(substance="CD"),
        make_line() + ";",
    )
    write_export(
        inbox / "b.csv",
        make_line(),
        ";" * 30_000,
        "\t",
        make_line(value="2,5", year="junk"),
    )
    assert run_ingest() == [1.0, 1.0, 2.5]
    delete_last_commit(tmp_path)
    write_export(inbox / "c.csv", make_line(value="3"))
    assert run_ingest() == [1.0, 1.0, 2.5, 3.0]
    ((file_name, *fields),) = rows_of(ingest.read_quarantined_records(spark, target))
    assert file_name.endswith("/a.csv") and fields == make_line(value="12d").split(";")


def test_region_totals_update_incrementally_and_replay_is_idempotent(
    spark, either_join, inbox, warehouse, tmp_path
):
    location_rows = [("01001", None, None, region) for region in ("West", "East", None)]
    locations_df = make_star_schema(spark, locations=location_rows).locations

    def process_batch(file_name, *records):
        write_parquet(inbox / file_name, records, RELEASE_SCHEMA)
        stream = read_record_stream(spark, str(inbox), RELEASE_SCHEMA)
        region_totals.start_region_totals(
            stream, locations_df, warehouse
        ).awaitTermination()
        return rows_of(
            warehouse.read(region_totals.TABLE), "region", "row_count", "tonnes"
        )

    ignored = [
        make_record(value="0"),
        make_record(year=None),
        make_record(value="junk"),
    ]
    assert process_batch("a", make_record(), make_record(), *ignored) == [
        ("East", 2, 2.0)
    ]
    delete_last_commit(tmp_path)
    assert process_batch("b", make_record(), make_record(oktmo_code=None)) == [
        (None, 1, 1.0),
        ("East", 3, 3.0),
    ]


def test_older_or_invalid_filing_does_not_overwrite_latest_value(
    spark, either_join, inbox, warehouse, tmp_path
):
    def process_batch(file_name, *records):
        write_parquet(inbox / file_name, records, LATE_SCHEMA)
        stream = read_record_stream(spark, str(inbox), LATE_SCHEMA)
        latest_values.start_latest_values(stream, warehouse).awaitTermination()
        return rows_of(
            latest_values.latest_values(warehouse), "year", "value", "record_id"
        )

    assert process_batch("a", make_filing(9, 9, value="junk")) == []
    expected = [(2019, 1.0, 2), (2020, 5.0, 1)]
    assert (
        process_batch("b", make_filing(1, 5, value="5"), make_filing(2, 5, year="2019"))
        == expected
    )
    delete_last_commit(tmp_path)
    assert (
        process_batch(
            "c",
            make_filing(3, 4),
            make_filing(4, None),
            make_filing(5, 9, value="junk"),
        )
        == expected
    )
    same_timestamp = make_filing(6, 5, value="0")
    duplicate = make_filing(1, 5, value="5")
    assert process_batch("d", same_timestamp, duplicate) == [
        (2019, 1.0, 2),
        (2020, 0.0, 6),
    ]


def test_new_batches_merge_on_read_without_rewriting_compacted_files(
    spark, inbox, warehouse
):
    def process_batch(file_name, *records):
        write_parquet(inbox / file_name, records, LATE_SCHEMA)
        stream = read_record_stream(spark, str(inbox), LATE_SCHEMA)
        latest_values.start_latest_values(stream, warehouse).awaitTermination()

    def read_latest_rows():
        return rows_of(latest_values.latest_values(warehouse), "code", "record_id")

    process_batch(
        "a",
        *(make_filing(record_id, 5, code=str(record_id)) for record_id in (1, 2, 3)),
    )
    assert latest_values.compact_values(warehouse) == [2020]
    compacted_files = warehouse.read(latest_values.COMPACTED_TABLE).inputFiles()
    older = make_filing(4, 4, code="1")
    newer = make_filing(5, 6, code="2")
    new_key = make_filing(6, 1, code="4")
    process_batch("b", older, newer, new_key)
    assert (
        warehouse.read(latest_values.COMPACTED_TABLE).inputFiles()
        == compacted_files
        != []
    )
    assert read_latest_rows() == [("1", 1), ("2", 5), ("3", 3), ("4", 6)]

    assert [latest_values.compact_values(warehouse) for _ in range(2)] == [[2020], []]
    for folder in latest_values.list_compacted_folders(warehouse):
        shutil.rmtree(folder.removeprefix("file:"))
    assert (warehouse.root / latest_values.RECENT_TABLE).names() == []
    assert read_latest_rows() == [("1", 1), ("2", 5), ("3", 3), ("4", 6)]


def test_batch_writes_only_its_own_latest_records(
    spark, either_join, inbox, warehouse, tmp_path
):
    for batch in range(20):
        records = [
            make_filing(n, 5, code=str(n // 2))
            for n in range(10 * batch, 10 * batch + 10)
        ]
        write_parquet(inbox / str(batch), records, LATE_SCHEMA)
    stream = read_record_stream(spark, str(inbox), LATE_SCHEMA, files_per_batch=1)
    latest_values.start_latest_values(stream, warehouse).awaitTermination()
    row_counts = Counter()
    for path in (tmp_path / "warehouse").rglob("*.parquet"):
        row_counts[path.parent] += pq.read_metadata(path).num_rows
    assert list(row_counts.values()) == [5] * 20


def test_intake_deduplicates_and_counts_by_utc_date(
    spark, setting, inbox, warehouse, tmp_path
):
    setting("spark.sql.session.timeZone", "Asia/Vladivostok")

    def process_batch(file_name, *records):
        write_parquet(inbox / file_name, records, LATE_SCHEMA)
        stream = read_record_stream(spark, str(inbox), LATE_SCHEMA)
        intake.start_daily_intake(
            stream, warehouse, state_partitions=2
        ).awaitTermination()
        return rows_of(warehouse.read(intake.TABLE))

    evening_filing = make_filing(1, 30, hour=23)
    assert process_batch("a", evening_filing, evening_filing) == [
        (date(2025, 3, 30), "clean", 1)
    ]
    delete_last_commit(tmp_path)
    assert process_batch(
        "b",
        evening_filing,
        make_filing(2, 1, value="junk"),
        make_filing(3, None, substance="ND"),
    ) == [
        (None, "excluded_substance", 1),
        (date(2025, 3, 1), "bad_value", 1),
        (date(2025, 3, 30), "clean", 1),
    ]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_running_query_processes_files_as_they_arrive(
    spark, inbox, warehouse, tmp_path
):
    stream = read_record_stream(spark, str(inbox), LATE_SCHEMA)
    query = intake.start_daily_intake(stream, warehouse, interval="100 milliseconds")
    try:
        for count in (1, 2):
            records = [make_filing(record_id, 1) for record_id in range(count)]
            write_parquet(tmp_path / "upload", records, LATE_SCHEMA)
            (tmp_path / "upload").rename(inbox / str(count))
            query.processAllAvailable()
            assert rows_of(warehouse.read(intake.TABLE), "record_count") == [(count,)]
    finally:
        query.stop()
