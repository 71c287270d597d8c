"""Tests for table publishing and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from airtally.schemas import FACT_SCHEMA
from airtally.sources.filesystem import StoragePath
from airtally.sources.scratch import (
    materialize,
    release_materialized,
    get_checkpoint_root,
)
from airtally.sources.warehouse import MissingTableError, Warehouse
from tests.builders import make_fact, make_facts_df, write_parquet
from tests.comparison import rows_of


def make_yearly_facts_df(spark, value, *years):
    return make_facts_df(spark, [make_fact(year=year, value=value) for year in years])


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession, since tests cannot start a real cluster."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_round_trip_preserves_types_and_null_years(spark, warehouse):
    facts_df = make_yearly_facts_df(spark, 1.0, 2020, None, -5)
    with warehouse.revise() as revision:
        revision.write_by_year("facts", facts_df)
    stored_df = Warehouse(spark, str(warehouse.root)).read("facts")
    assert (stored_df.dtypes, rows_of(stored_df)) == (
        facts_df.dtypes,
        rows_of(facts_df),
    )


def test_revision_is_invisible_to_readers_until_published(spark, warehouse):
    warehouse.store("a", make_yearly_facts_df(spark, 1.0, 2020))
    initial_snapshot = warehouse.snapshot()
    with warehouse.revise() as revision:
        revision.write("a", make_yearly_facts_df(spark, 2.0, 2020))
        revision.write("b", make_yearly_facts_df(spark, 2.0, 2020))
        assert warehouse.snapshot() == initial_snapshot
    assert rows_of(warehouse.read("a"), "value") == [(2.0,)]
    assert rows_of(initial_snapshot.read("a"), "value") == [(1.0,)]
    assert warehouse.snapshot(version=1) == initial_snapshot


def test_failed_revision_is_not_published(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.revise() as revision:
        revision.write("a", make_yearly_facts_df(spark, 1.0, 2020))
        raise ZeroDivisionError
    with pytest.raises(MissingTableError):
        warehouse.read("a")
    assert warehouse.unused_folders() == []
    warehouse.store("a", make_yearly_facts_df(spark, 1.0, 2020))
    assert len(warehouse.unused_folders()) == 1


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.revise():
        Warehouse(spark, str(warehouse.root)).store(
            "a", make_yearly_facts_df(spark, 1.0, 2020)
        )
    assert warehouse.read("a").count() == 1


def test_revision_preserves_unmodified_tables(spark, warehouse):
    for name in ("kept", "dropped"):
        warehouse.declare(name, FACT_SCHEMA)
    with warehouse.revise() as revision:
        revision.drop("dropped", "absent")
        revision.write("new", make_yearly_facts_df(spark, 1.0, 2020))
    assert list(warehouse.snapshot().tables) == ["kept", "new"]


def test_adopt_rejects_missing_path(warehouse, tmp_path):
    with pytest.raises(MissingTableError), warehouse.revise() as revision:
        revision.adopt("facts", str(tmp_path / "absent"), FACT_SCHEMA)


def test_replace_years_does_not_modify_external_files(spark, warehouse, tmp_path):
    rows = [make_fact(year=year) for year in (None, 2019, 2020, 2021)]
    source_path = Path(write_parquet(tmp_path / "facts.parquet", rows, FACT_SCHEMA))
    original_bytes = source_path.read_bytes()
    with warehouse.revise() as revision:
        revision.adopt("facts", str(source_path), FACT_SCHEMA)
    for value, years in ((2.0, [2020, 2021]), (3.0, [2021, 2022]), (4.0, [2020])):
        with warehouse.revise() as revision:
            assert (
                revision.replace_years(
                    "facts", make_yearly_facts_df(spark, value, *years)
                )
                == years
            )

    values_by_year = dict(rows_of(warehouse.read("facts"), "year", "value"))
    assert values_by_year == {None: 1.0, 2019: 1.0, 2020: 4.0, 2021: 3.0, 2022: 3.0}
    assert source_path.read_bytes() == original_bytes
    assert len(warehouse.unused_folders()) == 1


def test_replaced_partitions_are_listed_as_unused_while_siblings_are_in_use(
    spark, warehouse
):
    with warehouse.revise() as revision:
        revision.write_by_year(
            "facts", make_yearly_facts_df(spark, 1.0, None, 2019, 2020, 2021)
        )
    with warehouse.revise() as revision:
        revision.replace_years(
            "facts", make_yearly_facts_df(spark, 2.0, 2020), years=[None, 2021]
        )
    unused_folders = warehouse.unused_folders()
    assert [folder.rpartition("=")[2][:6] for folder in unused_folders] == [
        "2020",
        "2021",
        "__HIVE",
    ]
    for folder in unused_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert rows_of(warehouse.read("facts"), "year", "value") == [
        (2019, 1.0),
        (2020, 2.0),
    ]


def test_warehouse_can_be_moved(spark, warehouse, tmp_path):
    warehouse.store("a", make_yearly_facts_df(spark, 1.0, 2020))
    new_root = (tmp_path / "warehouse").rename(tmp_path / "other name")
    assert Warehouse(spark, str(new_root)).read("a").count() == 1


def test_declared_table_is_empty_until_written(spark, warehouse):
    warehouse.declare("a", FACT_SCHEMA)
    assert (warehouse.read("a").schema, warehouse.read("a").count()) == (FACT_SCHEMA, 0)
    warehouse.store("a", make_yearly_facts_df(spark, 1.0, 2020))
    warehouse.declare("a", FACT_SCHEMA)
    assert warehouse.read("a").count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(make_yearly_facts_df(spark, 1.0, 2020), "test")
    root = str(StoragePath(spark, get_checkpoint_root(spark)))
    assert materialized_df.count() == 1
    assert all(
        str(StoragePath(spark, path)).startswith(root)
        for path in materialized_df.inputFiles()
    )


def test_release_materialized_deletes_only_scratch_files(spark, tmp_path):
    source_df = spark.read.parquet(
        write_parquet(tmp_path / "facts", [make_fact()], FACT_SCHEMA)
    )
    materialized_df = materialize(source_df, "test")
    files = [
        StoragePath(spark, df.inputFiles()[0]) for df in (source_df, materialized_df)
    ]
    release_materialized(source_df, materialized_df, materialized_df)
    assert [path.exists() for path in files] == [True, False]


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_root(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_stub_session("yarn"))
