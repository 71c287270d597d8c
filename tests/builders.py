"""Test data builders. Rows are dicts built from default values plus per-test overrides."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.sources.tables import SOURCE_SCHEMAS, table_path
from airtally.star import Star

HEADER = ";".join(f"c{number}" for number in range(1, 15))

_DEFAULT_LINE = "1;Emitted;t;101;0330;SO2;x;m;North;Central;Alpha;01001;2020;1"
_DEFAULT_RECORD = dict(zip(schemas.RECORD_FIELDS, _DEFAULT_LINE.split(";")))
_DEFAULT_FACT = dict(
    zip(schemas.FACT_COLUMNS, ("1", "101", "0330", 1.0, "01001", 2020))
)


def make_record(**overrides) -> dict:
    """Build a raw record."""
    return _DEFAULT_RECORD | overrides


def make_line(**overrides) -> str:
    """Build a line of an export file."""
    return ";".join(make_record(**overrides).values())


def make_fact(**overrides) -> dict:
    """Build a fact table row."""
    return _DEFAULT_FACT | overrides


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_release_df(spark: SparkSession, *records: dict) -> DataFrame:
    """Build a DataFrame of raw records. `record_no` defaults to each record's 1-based position."""
    rows = [{"record_no": number} | row for number, row in enumerate(records, start=1)]
    return make_df(spark, rows, schemas.RELEASE_SCHEMA)


def make_facts_df(spark: SparkSession, rows: Iterable) -> DataFrame:
    """Build a fact table DataFrame."""
    return make_df(spark, rows, schemas.FACT_SCHEMA)


def make_star_schema(
    spark: SparkSession, facts=(), indicators=(), substances=(), locations=()
) -> Star:
    """Build a star schema from fact and dimension rows."""
    return Star(
        make_facts_df(spark, facts),
        make_df(spark, indicators, schemas.INDICATOR_SCHEMA),
        make_df(spark, substances, schemas.SUBSTANCE_SCHEMA),
        make_df(spark, locations, schemas.LOCATION_SCHEMA),
    )


def write_export(path: Path, *lines: str, header: str = HEADER) -> str:
    """Write an export file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in (header, *lines)), encoding="utf-8")
    return str(path)


def write_parquet(path: Path | str, rows: Iterable, schema: StructType) -> str:
    """Write one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def write_source_folder(folder: Path, **tables: Iterable) -> str:
    """Write all source tables to a folder. Omitted tables are written empty."""
    for name, schema in SOURCE_SCHEMAS.items():
        write_parquet(table_path(str(folder), name), tables.get(name, ()), schema)
    return str(folder)


def _to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(dicts, to_arrow_schema(schema))
