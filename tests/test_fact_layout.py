"""Tests for the Parquet file layout of the fact table."""

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

from airtally.schemas import SERIES_KEY
from airtally.sources.star_store import write_facts
from airtally.star import FACTS
from tests.builders import make_fact


def write_fact_files(warehouse, row_count, **column_exprs):
    """Write default facts, overriding columns with SQL expressions over `id`, and return the file paths."""
    columns = {name: lit(value) for name, value in make_fact().items()}
    columns |= {name: expr(expression) for name, expression in column_exprs.items()}
    facts_df = (
        warehouse.spark.range(row_count, numPartitions=8)
        .withColumns(columns)
        .drop("id")
    )
    with warehouse.revise() as revision:
        write_facts(revision, facts_df)
    return [path.removeprefix("file://") for path in warehouse.read(FACTS).inputFiles()]


def test_files_are_partitioned_by_year_and_sorted_by_series_key(warehouse):
    hashed_key_exprs = {name: f"string(hash(id, '{name}') % 3)" for name in SERIES_KEY}
    paths = write_fact_files(
        warehouse, 1000, year="int(2020 + id % 2)", **hashed_key_exprs
    )
    assert {path.split("/")[-2] for path in paths} == {"year=2020", "year=2021"}
    for path in paths:
        rows = pq.ParquetFile(path).read().to_pylist()
        keys = [[row[name] for name in SERIES_KEY] for row in rows]
        assert keys == sorted(keys)


def test_skewed_year_partition_of_identical_rows_is_split_across_files(
    warehouse, setting
):
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    assert len(write_fact_files(warehouse, 100_000)) == 8


def test_writes_bloom_filter_when_territory_codes_exceed_dictionary_size(warehouse):
    (path,) = write_fact_files(warehouse, 100_000, oktmo_code="lpad(id * 2, 11, '0')")
    probe_sql = (
        "SELECT bloom_filter_excludes FROM parquet_bloom_probe(?, 'oktmo_code', ?)"
    )
    with duckdb.connect() as connection:
        for code, is_excluded in (("00000001000", False), ("00000001001", True)):
            assert connection.execute(probe_sql, [path, code]).fetchall() == [
                (is_excluded,)
            ]
