"""Fact-sized stages shuffle narrow rows and scale their partition count with the fact table."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from airtally.operators import partitioning, ranking
from airtally.operators.geography import emission_concentration
from airtally.operators.lineage import lineage_annual_totals
from airtally.operators.scopes import SUMMARY_KEYS, StarScope, report_summary
from airtally.operators.view import enriched_view
from airtally.plans import summary
from airtally.plans.stored_view import VIEW, StoredView
from airtally.plans.summary import SUMMARY, store_summary
from airtally.plans.update import publish_late_returns
from airtally.schemas import FACT_COLUMNS, LATE_SCHEMA, PLACE_COLUMNS, RELEASE_SCHEMA
from airtally.sources.scratch import materialize
from airtally.sources.star_store import shallow_clone_source_star, open_star
from airtally.sources.warehouse import Revision
from airtally.streaming import region_totals
from airtally.streaming.runner import read_record_stream
from tests.builders import (
    make_fact,
    make_df,
    make_record,
    write_parquet,
    write_source_folder,
)
from tests.comparison import assert_rows_equal, rows_of

TERRITORY_COUNT = 4000


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write synthetic territories, two per place. Territory N reports N tonnes in both years."""
    codes = {number: f"{number:05d}" for number in range(1, TERRITORY_COUNT + 1)}
    return write_source_folder(
        tmp_path_factory.mktemp("territories"),
        stored_emissions=[
            make_fact(oktmo_code=code, year=year, value=float(number))
            for number, code in codes.items()
            for year in (2019, 2020)
        ],
        stored_locations=[
            (
                code,
                f"Town {(number + 1) // 2}",
                f"District {(number + 1) // 10}",
                "North",
            )
            for number, code in codes.items()
        ],
        stored_indicators=[("101", "Emitted")],
        stored_substances=[("0330", "SO2")],
    )


@pytest.fixture
def tasks(spark, folder, monkeypatch):
    """Lower the bytes per task and return a task count above the session's shuffle partitions."""
    monkeypatch.setattr(partitioning, "STORED_BYTES_PER_TASK", 2000)
    task_count = partitioning.estimate_task_count(open_star(spark, folder).facts)
    assert task_count > 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return task_count


@pytest.fixture
def shuffles_of(capsys):
    """Return a function listing the columns and partitioning of each shuffle of emission values."""

    def get_shuffles(df):
        capsys.readouterr()
        df.explain("formatted")
        matches = re.findall(
            r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
        )
        exchanges = [
            (set(re.findall(r"(\w+)#", columns)), spec) for columns, spec in matches
        ]
        return [
            (columns, spec)
            for columns, spec in exchanges
            if columns & {"value", "tonnes", "sum"}
        ]

    return get_shuffles


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to year-partitioned writes, keyed by table name."""
    dfs_by_table = {}
    original_write = Revision._by_year

    def capture_write(revision, name, df, options):
        dfs_by_table.setdefault(name, []).append(df)
        return original_write(revision, name, df, options)

    monkeypatch.setattr(Revision, "_by_year", capture_write)
    return dfs_by_table


def test_task_count_scales_with_table_size_unless_size_is_unknown(spark):
    rows_per_task = partitioning.STORED_BYTES_PER_TASK // 8
    counts = [
        partitioning.estimate_task_count(spark.range(rows_per_task * n))
        for n in (0, 1000, 10_000)
    ]
    assert counts == [spark.sparkContext.defaultParallelism, 1000, 10_000]
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
    assert partitioning.estimate_task_count(unknown_size_df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_summary_write_and_update_each_shuffle_raw_values_once(
    spark, folder, warehouse, tasks, written, shuffles_of
):
    store_summary(
        open_star(spark, folder), shallow_clone_source_star(warehouse, folder)
    )
    publish_late_returns(
        warehouse, make_df(spark, [make_record(record_id=1)], LATE_SCHEMA)
    )
    initial_df, updated_df = written[SUMMARY]
    for df in (initial_df, updated_df):
        ((columns, spec),) = shuffles_of(df)
        assert columns.isdisjoint({"indicator", "substance_display", "sum"})
        assert f", {tasks})" in spec or df is updated_df


def test_summary_matches_view_totals(spark, awkward_folder, either_join):
    star = open_star(spark, awkward_folder)
    totals_df = StarScope(star).sums(*SUMMARY_KEYS)
    assert report_summary(star).dtypes == totals_df.dtypes
    assert_rows_equal(report_summary(star), totals_df.collect())


def test_new_dimension_rows_reaggregate_only_affected_districts(
    spark, folder, warehouse, monkeypatch
):
    fact_counts = []

    def capture_fact_count(star):
        fact_counts.append(star.facts.count())
        return report_summary(star)

    store_summary(
        open_star(spark, folder), shallow_clone_source_star(warehouse, folder)
    )
    monkeypatch.setattr(summary, "report_summary", capture_fact_count)
    late_record = make_record(
        record_id=1, year="2021", indicator="Reworded", municipal_district="District 7"
    )
    publish_late_returns(warehouse, make_df(spark, [late_record], LATE_SCHEMA))
    # The new fact, plus two years for the moved territory and the ten others in its new district.
    assert fact_counts == [1 + 2 * 11]
    rebuilt_df = StarScope(open_star(spark, str(warehouse.root))).sums(*SUMMARY_KEYS)
    assert_rows_equal(warehouse.read(SUMMARY), rebuilt_df.collect())


@pytest.mark.parametrize("descriptions", [[], [None, "a", "b"], ["a", "a"]], ids=str)
def test_incremental_summary_matches_rebuild_with_missing_data(
    spark, warehouse, tmp_path, descriptions
):
    places = {
        "1": ("A", "North"),
        "2": (None, "North"),
        "3": (None, None),
        "4": ("B", None),
    }
    source_folder = write_source_folder(
        tmp_path / "source",
        stored_emissions=[
            make_fact(oktmo_code=code, year=year, value=2.0**i)
            for i, code in enumerate([*places, "placed later", "never placed", None])
            for year in (2019, None)
        ],
        stored_locations=[
            ("2", "Town", "A", "North"),
            *((code, "Town", *place) for code, place in places.items()),
        ],
        stored_indicators=[("101", description) for description in descriptions],
    )
    store_summary(
        open_star(spark, source_folder),
        shallow_clone_source_star(warehouse, source_folder),
    )
    late_record = make_record(
        record_id=1, oktmo_code="placed later", municipal_district=None
    )
    publish_late_returns(warehouse, make_df(spark, [late_record], LATE_SCHEMA))
    rebuilt_df = StarScope(open_star(spark, str(warehouse.root))).sums(*SUMMARY_KEYS)
    assert_rows_equal(warehouse.read(SUMMARY), rebuilt_df.collect())


def test_concentration_processes_territories_in_bounded_partitions(
    spark, folder, tasks, shuffles_of, monkeypatch
):
    dfs_by_purpose = {}

    def capture_materialize(df, purpose):
        dfs_by_purpose[purpose] = df
        return materialize(df, purpose)

    monkeypatch.setattr(ranking, "materialize", capture_materialize)
    result_df = emission_concentration(open_star(spark, folder).facts)
    counts = rows_of(
        result_df,
        "year",
        "territory_count",
        "territories_for_half",
        "territories_for_90",
    )
    assert counts == [(year, TERRITORY_COUNT, 1172, 2736) for year in (2019, 2020)]
    ((columns, spec),) = shuffles_of(dfs_by_purpose["values"])
    assert "sum" not in columns and f", {tasks})" in spec


@pytest.mark.parametrize(
    ("limit", "beside_facts"),
    [("10m", [set()]), ("10k", [{"key_hash"}, set(PLACE_COLUMNS)])],
)
def test_stored_view_does_not_shuffle_broadcastable_text_columns(
    spark, folder, warehouse, setting, tasks, written, shuffles_of, limit, beside_facts
):
    setting("spark.sql.autoBroadcastJoinThreshold", limit)
    stored_df = StoredView(folder, warehouse).read()
    shuffles = shuffles_of(*written[VIEW])
    assert [columns - set(FACT_COLUMNS) for columns, _ in shuffles] == beside_facts
    assert tasks <= len(stored_df.inputFiles()) <= tasks + 1
    assert rows_of(stored_df) == rows_of(enriched_view(open_star(spark, folder)))


def test_lineage_totals_use_bounded_partitions(spark, folder, either_join, tasks):
    totals_df = lineage_annual_totals(open_star(spark, folder))
    assert rows_of(totals_df, "lineage_code", "year", "reporting_codes", "tonnes") == [
        (f"{number:05d}", year, 2, 2.0 * number + 1)
        for number in range(1, TERRITORY_COUNT, 2)
        for year in (2019, 2020)
    ]
    partition_sizes_df = (
        totals_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert (
        partition_sizes_df.agg(F.max("count")).first()[0] < 2 * TERRITORY_COUNT / tasks
    )


@pytest.mark.parametrize(("bytes_per_task", "sorts"), [(1_000_000, 0), (100, 2)])
def test_stream_shuffles_records_once_and_sorts_only_for_large_region_lookup(
    spark,
    folder,
    warehouse,
    tmp_path,
    no_broadcast,
    monkeypatch,
    capsys,
    bytes_per_task,
    sorts,
):
    original_write = Revision.write

    def explain_and_write(revision, name, df):
        df.explain()
        original_write(revision, name, df)

    monkeypatch.setattr(Revision, "write", explain_and_write)
    monkeypatch.setattr(partitioning, "STORED_BYTES_PER_TASK", bytes_per_task)
    records = [
        make_record(oktmo_code=code)
        for code in ("00001", "00001", "00002", "unknown", None)
    ]
    write_parquet(tmp_path / "inbox" / "a", records, RELEASE_SCHEMA)
    stream_df = read_record_stream(spark, str(tmp_path / "inbox"), RELEASE_SCHEMA)
    locations_df = open_star(spark, folder).locations
    region_totals.start_region_totals(
        stream_df, locations_df, warehouse
    ).awaitTermination()

    totals_df = warehouse.read(region_totals.TABLE)
    assert rows_of(totals_df, "region", "row_count", "tonnes") == [
        (None, 2, 2.0),
        ("North", 3, 3.0),
    ]
    plan = capsys.readouterr().out
    assert not re.search(r"Aggregate\(keys=[^]]*oktmo_code", plan)
    assert len(re.findall(r"Exchange .*oktmo_code", plan)) == 2
    assert plan.count("Sort [") == sorts
