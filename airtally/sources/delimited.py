"""Read and write tables in the export files' CSV dialect, without trimming or altering text."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    split_part,
)
from pyspark.sql.types import StructType

from airtally.operators.joins import join_lookup
from airtally.sources.exports import SEPARATOR
from airtally.sources.scratch import materialize

_CSV_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV to a new folder, preserving any sort order across part files."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(folder)


def read_delimited(
    spark: SparkSession, folder: str, schema: StructType, group_col: str
) -> DataFrame:
    """Read `write_delimited` output, adding each row's `line_position` within its group.

    Rows sharing a `group_col` value must have been written contiguously. Positions combine the row
    index in each file with the group's row count in earlier files, so no group has to be processed
    by a single task.
    """
    # A null marker that never occurs in the data keeps quoted empty strings distinct from nulls.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
    )
    file_no = (
        split_part("_metadata.file_name", lit("-"), lit(2)).cast("int").alias("file_no")
    )
    row_id = monotonically_increasing_id().alias("row_id")
    df = materialize(reader.csv(folder).select("*", file_no, row_id), "delimited")
    running_count = F.sum(count("*")).over(
        Window.partitionBy(group_col).orderBy("file_no")
    )
    offsets_df = df.groupBy(group_col, "file_no").agg(
        (running_count - F.max("row_id")).alias("shift")
    )
    joined_df = join_lookup(
        df, materialize(offsets_df, "shifts"), [group_col, "file_no"]
    )
    return joined_df.select(
        *schema.names, (col("row_id") + col("shift")).alias("line_position")
    )
