"""Readers, writers and file layout for the four star schema tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from airtally.schemas import FACT_COLUMNS, SERIES_KEY
from airtally.sources.filesystem import StoragePath
from airtally.sources.tables import SOURCE_SCHEMAS, read_table, table_path
from airtally.sources.warehouse import MissingTableError, Revision, Snapshot, Warehouse
from airtally.star import FACTS, SOURCE_NAMES, WAREHOUSE_NAMES, Star

_SOURCE_NAME = dict(zip(WAREHOUSE_NAMES, SOURCE_NAMES))

# `oktmo_code` is the last sort key, so territory lookups rely on a Bloom filter instead.
_TERRITORY_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#oktmo_code": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
# For tables with location names. If these exceed the dictionary page size (1 MB by default),
# Parquet falls back to plain encoding and stores the full names in every row.
DENORMALIZED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(8 * 2**20),
}


def find_star_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the latest snapshot of a warehouse, or None for a flat source folder."""
    snapshot = Warehouse(spark, folder).snapshot()
    if snapshot.tables:
        return snapshot
    if not StoragePath(spark, table_path(folder, SOURCE_NAMES.facts)).exists():
        raise MissingTableError(
            f"{folder} is neither a warehouse nor a folder of stored tables"
        )
    return None


def open_star(spark: SparkSession, folder: str) -> Star:
    """Read the star schema tables from a warehouse or a flat source folder."""
    snapshot = find_star_snapshot(spark, folder)
    if not snapshot:
        return Star(
            *(read_table(spark, folder, name) for name in SOURCE_NAMES), SOURCE_NAMES
        )
    return read_snapshot_star(snapshot)


def read_snapshot_star(version: Snapshot | Revision) -> Star:
    """Read the star schema tables from a warehouse snapshot or an uncommitted revision."""
    facts_df, *dimension_dfs = (version.read(name) for name in WAREHOUSE_NAMES)
    return Star(facts_df.select(*FACT_COLUMNS), *dimension_dfs)


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a star schema table by its warehouse name from a warehouse or a flat source folder."""
    snapshot = Warehouse(spark, folder).snapshot()
    return (
        snapshot.read(name)
        if snapshot.tables
        else read_table(spark, folder, _SOURCE_NAME[name])
    )


def shallow_clone_source_star(
    warehouse: Warehouse, folder: str, table_names: Iterable[str] = WAREHOUSE_NAMES
) -> Warehouse:
    """Initialize a warehouse as a shallow clone of a source folder's immutable star schema."""
    with warehouse.revise() as revision:
        for name in table_names:
            source_name = _SOURCE_NAME[name]
            revision.adopt(
                name, table_path(folder, source_name), SOURCE_SCHEMAS[source_name]
            )
    return warehouse


def write_facts(revision: Revision, facts: DataFrame, name: str = FACTS) -> None:
    """Overwrite a fact table, partitioned by year and clustered for lookups."""
    revision.write_by_year(name, _cluster_facts(facts), _TERRITORY_BLOOM_FILTER_OPTIONS)


def write_denormalized_facts(revision: Revision, df: DataFrame, name: str) -> None:
    """Overwrite a denormalized fact table, preserving the input's range partitioning by year."""
    sorted_df = df.sortWithinPartitions("year", *SERIES_KEY)
    revision.write_by_year(
        name, sorted_df, _TERRITORY_BLOOM_FILTER_OPTIONS | DENORMALIZED_WRITE_OPTIONS
    )


def replace_fact_years(
    revision: Revision, facts: DataFrame, name: str = FACTS
) -> list[int]:
    """Overwrite only the year partitions present in `facts` and return those years."""
    return revision.replace_years(
        name, _cluster_facts(facts), _TERRITORY_BLOOM_FILTER_OPTIONS
    )


def write_dimension(revision: Revision, name: str, df: DataFrame) -> None:
    """Overwrite a dimension, sorted by its key and then its other columns, with nulls last."""
    revision.write(name, df.orderBy(*map(asc_nulls_last, df.columns)))


def _cluster_facts(facts: DataFrame) -> DataFrame:
    """Cluster facts so lookups prune partitions by year, files by section and pages by other keys.

    Rebalancing splits a skewed (year, section) partition across tasks according to its size and,
    unlike a global sort, needs no sampling pass over the input.
    """
    return facts.hint("rebalance", "year", "section").sortWithinPartitions(
        "year", *SERIES_KEY
    )
