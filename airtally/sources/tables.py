"""Readers for flat source folders, which store each input table as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from airtally import schemas

SOURCE_SCHEMAS = {
    "emission_lines": schemas.LINE_SCHEMA,
    "emission_records": schemas.RELEASE_SCHEMA,
    "late_records": schemas.LATE_SCHEMA,
    "report_selections": schemas.SELECTION_SCHEMA,
    "stored_emissions": schemas.FACT_SCHEMA,
    "stored_indicators": schemas.INDICATOR_SCHEMA,
    "stored_locations": schemas.LOCATION_SCHEMA,
    "stored_substances": schemas.SUBSTANCE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a source folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a source folder with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_as_stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for schema validation."""
    return spark.read.parquet(table_path(folder, name))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a placeholder for a table with no files yet, which the planner knows is empty."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)
