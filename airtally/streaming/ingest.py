"""Ingest export files exactly once as they arrive, quarantining unparseable values.

Facts and quarantined records are two partitions of one file sink. Each file is therefore parsed
once, and the sink's log commits both partitions atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtally.functions.parsing import parse_year
from airtally.operators.cleaning import BAD_VALUE, CLEAN, classify_records, has_outcome
from airtally.schemas import FACT_COLUMNS, FACT_SCHEMA, RECORD_FIELDS, text_schema
from airtally.sources.exports import STANDARD_FORMAT, ExportFormat, read_export_stream
from airtally.sources.filesystem import StoragePath
from airtally.sources.tables import empty_table
from airtally.streaming.runner import FILES_PER_BATCH, start

TABLE = "ingested"

_RECORD = text_schema("file_name", *RECORD_FIELDS)
_STORED_SCHEMA = StructType(
    [*FACT_SCHEMA, *text_schema("record", "outcome", record=_RECORD)]
)


def start_file_ingest(
    spark: SparkSession,
    input_dir: str,
    target: str,
    *,
    export_format: ExportFormat = STANDARD_FORMAT,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the clean facts from each new file in `input_dir` to `target`."""
    classified = classify_records(
        read_export_stream(spark, input_dir, files_per_batch, export_format)
    )
    output_df = classified.where(
        has_outcome(CLEAN) | has_outcome(BAD_VALUE)
    ).withColumns(
        {
            "record": when(has_outcome(BAD_VALUE), struct(*_RECORD.names)),
            "year": parse_year(col("year")),
            "value": col("amount"),
        }
    )
    writer = (
        output_df.select(*_STORED_SCHEMA.names)
        .writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{target}/{TABLE}")
    )
    return start(writer, target, TABLE, interval)


def read_ingested_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the facts from all committed batches."""
    return _read_by_outcome(spark, target, CLEAN).select(*FACT_COLUMNS)


def read_quarantined_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the file name and the 14 raw fields of each record with an unparseable value."""
    return _read_by_outcome(spark, target, BAD_VALUE).select("record.*")


def _read_by_outcome(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    path = f"{target}/{TABLE}"
    if not StoragePath(spark, f"{path}/outcome={outcome}").exists():
        return empty_table(spark, _STORED_SCHEMA)
    return spark.read.schema(_STORED_SCHEMA).parquet(path).where(has_outcome(outcome))
