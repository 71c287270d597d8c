"""Readers for export files: UTF-8 text with a header and fourteen semicolon-separated fields."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    mode,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    struct,
    trim,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from airtally.functions.parsing import count_fields, split_fields
from airtally.schemas import RECORD_FIELDS, text_schema
from airtally.sources.scratch import materialize

SEPARATOR = ";"

# Strings treated as null in any field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Sorting by these columns restores file and line order, regardless of input splits.
FILE_ORDER = ("file_name", "split_start", "row_id")

_CORRUPT_RECORD_COLUMN = "misfit_line"


@dataclass(frozen=True)
class ExportFormat:
    """CSV format options for a sender's export files.

    Fields after the fourteenth, up to `field_count`, are expected and ignored. `multi_line` allows
    line breaks inside quotes, but limits parallelism to one task per file.
    """

    separator: str = SEPARATOR
    field_count: int = len(RECORD_FIELDS)
    multi_line: bool = False

    def read(
        self,
        reader: DataFrameReader | DataStreamReader,
        path: str,
        *metadata_cols: Column,
    ) -> DataFrame:
        """Read `RECORD_FIELDS` and `metadata_cols`, dropping records with too many fields."""
        reader = reader.options(header=True, encoding="UTF-8", recursiveFileLookup=True)
        if self.multi_line:
            return self._read_multi_line(reader, path).select(
                *_fields(), *metadata_cols
            )
        # The CSV reader only skips the header. No line contains this separator, so none is split.
        lines_df = reader.csv(path, schema=text_schema("line_text"), sep="\r", quote="")
        return self.parse(lines_df.select("line_text", *metadata_cols))

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Replace `line_text` with its parsed fields, first dropping lines with too many fields."""
        line = col("line_text")
        other_cols = lines_df.drop("line_text").columns
        sep_bytes = octet_length(line) - octet_length(
            replace(line, lit(self.separator))
        )
        is_valid = (sep_bytes < self.field_count) | (
            self.fields_in("line_text") <= self.field_count
        )
        schema = text_schema(*self._field_names()).toDDL()
        record = from_csv(line, schema, {"sep": self.separator, "escape": '"'})
        # Without `inline`, Spark would reparse the line for every field referenced by a filter.
        parsed_df = lines_df.where(is_valid).select(inline(array(record)), *other_cols)
        return parsed_df.select(*_fields(), *other_cols)

    def fields_in(self, line_col: str) -> Column:
        """Count the fields in each raw line of `line_col`."""
        return count_fields(col(line_col), self.separator)

    def _field_names(self) -> list[str]:
        extra_fields = (
            f"extra_{i}" for i in range(len(RECORD_FIELDS), self.field_count)
        )
        return [*RECORD_FIELDS, *extra_fields]

    def _read_multi_line(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        """Read multiline CSV, dropping records flagged corrupt unless they have too few fields."""
        fields = self._field_names()
        # With column pruning, corrupt record detection would depend on the columns a query uses.
        parsed_df = reader.option("columnPruning", False).csv(
            path,
            schema=text_schema(*fields, _CORRUPT_RECORD_COLUMN),
            sep=self.separator,
            escape='"',
            multiLine=True,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        is_short = isnull(fields[-1]) & (
            self.fields_in(_CORRUPT_RECORD_COLUMN) < len(fields)
        )
        return parsed_df.where(isnull(_CORRUPT_RECORD_COLUMN) | is_short)


STANDARD_FORMAT = ExportFormat()


class Exports(NamedTuple):
    """Parsed export `records` and per-file `headers` (`file_name` and column `names`)."""

    records: DataFrame
    headers: DataFrame


def open_exports(
    spark: SparkSession, path: str, fmt: ExportFormat = STANDARD_FORMAT
) -> Exports:
    """Read a file or folder tree into the fourteen string fields and the `FILE_ORDER` columns.

    A file's header is its first non-blank line. Fields are mapped by position, not by header name.
    Blank lines and lines with too many fields are skipped, short lines are padded with nulls, and
    `MISSING_TOKENS` become null.

    Spark's CSV reader skips each file's first line with visible text, as well as lines containing
    only tabs or other control characters. A separate raw text scan recovers these few lines. The
    first in each file is its header, and the rest are records.
    """
    records_df = fmt.read(spark.read, path, *_file_order_columns())
    skipped_df = _find_skipped_header_lines(spark, path)
    if not fmt.multi_line:
        recovered_df = skipped_df.where("NOT is_header").select(
            "line_text", *FILE_ORDER
        )
        records_df = records_df.union(
            fmt.parse(recovered_df.withColumn("row_id", lit(-1)))
        )
    header_names = split_fields(col("line_text"), fmt.separator).alias("names")
    return Exports(
        records_df, skipped_df.where("is_header").select("file_name", header_names)
    )


def read_exports(
    spark: SparkSession, path: str, fmt: ExportFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return the records from `open_exports`, without the headers."""
    return open_exports(spark, path, fmt).records


def read_export_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    fmt: ExportFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Stream incoming records with their `file_name`, using the parsing rules of `open_exports`.

    Lines containing only control characters cannot be valid records and are treated as blank here.
    """
    reader = spark.readStream.options(**file_stream_options(files_per_batch))
    return fmt.read(reader, folder, _file_name())


def file_stream_options(files_per_batch: int) -> dict:
    """Return file source options that cap micro-batch size and include files of any age."""
    return {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }


def observe_record_counts(
    records_df: DataFrame, observation: Observation | str
) -> DataFrame:
    """Select `RECORD_FIELDS` and collect row and column count metrics when an action runs.

    Pass an `Observation` to read the counts in Python, or a name for Spark's query listeners.
    """
    return records_df.select(*RECORD_FIELDS).observe(
        observation,
        count("*").alias("row_count"),
        lit(len(RECORD_FIELDS)).alias("column_count"),
    )


def find_export_lines(spark: SparkSession, path: str, predicate: Column) -> DataFrame:
    """Return raw lines whose `line_text` matches `predicate`, with `line_no` and `file_name`.

    A single scan keeps matching lines and only counts the rest. Each line number is the position
    within its input split plus the line counts of earlier splits, so no file has to be processed by
    a single task.
    """
    split_keys = ["file_name", "split_start"]
    matched_line = when(predicate, struct("row_id", "line_text")).alias("found")
    counts_df = materialize(
        spark.read.text(path, recursiveFileLookup=True)
        .select(col("value").alias("line_text"), *_file_order_columns())
        .groupBy(*split_keys, matched_line)
        .agg(count("*").alias("lines"), F.max("row_id").alias("row_id")),
        "lines",
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    last_line_no = F.sum(F.sum("lines")).over(file_window)
    offsets_df = counts_df.groupBy(*split_keys).agg(
        (last_line_no - F.max("row_id")).alias("offset")
    )
    line_no = (col("found.row_id") + col("offset")).alias("line_no")
    matched_df = counts_df.where(isnotnull("found")).join(offsets_df, split_keys)
    return matched_df.select(line_no, "file_name", "found.line_text")


def _find_skipped_header_lines(spark: SparkSession, path: str) -> DataFrame:
    line = col("line_text")
    is_visible = (F.ascii(line) > ord(" ")) | line.rlike(r"[^\x00-\x20]")
    file_window = Window.partitionBy("file_name").orderBy("split_start", "row_id")
    # Each group has one split. Using `mode` makes Spark choose hash over sort aggregation.
    split_start = mode("split_start").alias("split_start")
    skipped_df = (
        spark.read.text(path, recursiveFileLookup=True)
        .select(col("value").alias("line_text"), *_file_order_columns())
        .where(when(is_visible, col("split_start") == 0).otherwise(trim(line) != ""))
        .groupBy("file_name", when(~is_visible, col("row_id")).alias("unseen"))
        .agg(split_start, F.min(struct("row_id", line)).alias("first"))
        .select("file_name", "split_start", "first.*")
        .withColumn("is_header", row_number().over(file_window) == 1)
    )
    return materialize(skipped_df, "headers")


def _fields() -> list[Column]:
    tokens = [lit(token) for token in MISSING_TOKENS]
    return [
        when(~col(name).isin(tokens), col(name)).alias(name) for name in RECORD_FIELDS
    ]


def _file_name() -> Column:
    uri = col("_metadata.file_path")
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri).alias("file_name")


def _file_order_columns() -> list[Column]:
    return [
        _file_name(),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("row_id"),
    ]
