"""Export file headers. Loads ignore them, but they are the only way to detect reordered columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    lit,
    min_by,
    posexplode,
    substr,
    trim,
    when,
)

from airtally.functions.parsing import split_fields
from airtally.operators.joins import join_lookup
from airtally.schemas import RECORD_FIELDS
from airtally.sources.exports import SEPARATOR
from airtally.sources.scratch import materialize

_BYTE_ORDER_MARK = "\ufeff"


def header_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Return the `line_no` and column `names` of each file's first non-blank line."""
    first_line_nos = lines.groupBy("file_name").agg(F.min("line_no").alias("first_no"))
    text = col("line_text")
    has_bom = (col("line_no") == col("first_no")) & text.startswith(_BYTE_ORDER_MARK)
    headers = (
        join_lookup(lines, materialize(first_line_nos, "files"), ["file_name"], "inner")
        .withColumn("line_text", when(has_bom, substr(text, lit(2))).otherwise(text))
        .where(trim(text) != "")
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("line_no"),
            min_by(text, "line_no").alias("line_text"),
        )
        .select("file_name", "line_no", split_fields(text, separator).alias("names"))
    )
    return materialize(headers, "headers")


def header_fields(headers: DataFrame) -> DataFrame:
    """Pair each file's header `names` with the record fields loaded from the same positions.

    `first_file_position` is the position of the same header name in the first file.
    """
    pairs = arrays_zip(
        col("names").alias("header_name"), lit(list(RECORD_FIELDS)).alias("field_name")
    )
    fields = headers.select("file_name", posexplode(pairs).alias("at", "pair")).select(
        "file_name", (col("at") + 1).alias("position"), "pair.*"
    )
    (first_file,) = headers.agg(F.min("file_name")).first()
    first_file_positions = (
        fields.where(col("file_name") == lit(first_file))
        .groupBy("header_name")
        .agg(F.min("position").alias("first_file_position"))
    )
    joined = join_lookup(fields, first_file_positions, ["header_name"])
    return joined.select(*fields.columns, "first_file_position")


def distinct_headers(headers: DataFrame) -> DataFrame:
    """Return each distinct list of `names` with its file count and first file, most common first."""
    counts = headers.groupBy("names").agg(
        count("*").alias("files"), F.min("file_name").alias("first_file")
    )
    return counts.orderBy(desc("files"), "first_file")
