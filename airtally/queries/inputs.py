"""Input and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import cleaning
from airtally.operators.scopes import StarScope
from airtally.operators.selection import EVERYTHING, Selection
from airtally.plans.load import Release
from airtally.sources.star_store import open_star
from airtally.sources.tables import read_table, table_path
from airtally.sources.warehouse import Warehouse


def open_source_release(spark: SparkSession, sf_dir: str) -> Release:
    """Open the source folder's release for loading."""
    return Release.from_parquet(spark, table_path(sf_dir, "emission_records"))


def read_clean_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and clean the records of the source folder's release."""
    return cleaning.clean_records(read_table(spark, sf_dir, "emission_records"))


def section_scope(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> StarScope:
    """Return a scope over the folder's star tables that produces one report per section."""
    return StarScope(open_star(spark, sf_dir), selection)


def get_output_warehouse(
    spark: SparkSession, target_dir: str | None, purpose: str
) -> Warehouse:
    """Return the warehouse at `target_dir`, or if unset a scratch one kept until the app exits."""
    return (
        Warehouse(spark, target_dir)
        if target_dir
        else Warehouse.in_scratch(spark, purpose)
    )
