"""Data profiling and quality checks run on a release before it is loaded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
    when,
)

from airtally.functions.measures import exact_sum, sum_where
from airtally.functions.predicates import is_finite, all_not_null
from airtally.functions.units import (
    KILOGRAM_UNITS,
    TONNE_UNITS,
    has_unit,
    value_in_tonnes,
)
from airtally.operators.view import filter_reportable
from airtally.schemas import FACT_COLUMNS, MEASUREMENT_KEY, RECORD_FIELDS
from airtally.sources.exports import STANDARD_FORMAT, ExportFormat


def find_field_count_errors(
    lines_df: DataFrame, export_format: ExportFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return lines with the wrong number of fields, with the error type in `problem`."""
    field_count = col("field_count")
    error_type = (
        when(field_count == 0, "blank")
        .when(field_count < export_format.field_count, "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        lines_df.withColumn("field_count", export_format.fields_in("line_text"))
        .where(field_count != export_format.field_count)
        .select(
            "line_no",
            "file_name",
            error_type.alias("problem"),
            "field_count",
            "line_text",
        )
    )


def malformed_lines(
    lines_df: DataFrame, export_format: ExportFormat = STANDARD_FORMAT
) -> DataFrame:
    """Run `find_field_count_errors` on the lines of complete files, excluding each file's header.

    Headers are found by aggregation and anti-joined against only the malformed lines, so no file
    is sorted or shuffled.
    """
    headers_df = lines_df.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return find_field_count_errors(lines_df, export_format).join(
        headers_df, ["line_no", "file_name"], "anti"
    )


def column_profile(
    raw_df: DataFrame, columns: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Return null, empty, padded and distinct counts and the maximum length per string column.

    A single scan computes value counts for all columns, so each distinct value is checked once.
    """
    unpivoted_df = raw_df.select(
        posexplode(array(*columns)).alias("at", "text"), lit(1).alias("rows")
    )
    # Add a zero-count row per column so that every column appears even if the release is empty.
    placeholders_df = raw_df.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    text, row_count = col("text"), col("rows")
    value_counts_df = (
        unpivoted_df.union(placeholders_df)
        .groupBy("at", text)
        .agg(F.sum(row_count).alias("rows"))
    )
    return value_counts_df.groupBy(
        get(lit(list(columns)), "at").alias("column_name")
    ).agg(
        sum_where(text.isNull(), row_count).alias("null_count"),
        sum_where(text == "", row_count).alias("empty_count"),
        sum_where(text.startswith(" ") | text.endswith(" "), row_count).alias(
            "padded_count"
        ),
        count(text).alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
    )


def find_duplicate_measurements(clean_df: DataFrame) -> DataFrame:
    """Return measurement keys with multiple records. `value_count` is 1 if all values are equal."""
    value_counts_df = (
        clean_df.where(all_not_null("oktmo_code", "year"))
        .groupBy(*MEASUREMENT_KEY, "value")
        .agg(count("*").alias("rows"), F.min("record_no").alias("record_no"))
    )
    return (
        value_counts_df.groupBy(*MEASUREMENT_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("value_count"),
            F.min("record_no").alias("first_record_no"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(col("row_count") > 1)
    )


def profile_units_and_levels(clean_df: DataFrame) -> DataFrame:
    """Profile each indicator's units and territory levels, which its totals do not distinguish."""
    indicator_window = Window.partitionBy("section", "code")

    def is_mixed(column: str) -> Column:
        return (
            ~F.min(column)
            .over(indicator_window)
            .eqNullSafe(F.max(column).over(indicator_window))
        )

    return (
        clean_df.groupBy("section", "code", "unit", "location_level")
        .agg(count("*").alias("row_count"), F.sum("value").alias("value_sum"))
        .select(
            "*",
            (col("row_count") / F.sum("row_count").over(indicator_window)).alias(
                "row_share"
            ),
            is_mixed("unit").alias("mixed_units"),
            is_mixed("location_level").alias("mixed_levels"),
        )
    )


def unit_corrected_totals(clean_df: DataFrame) -> DataFrame:
    """Return yearly totals both as loaded and with kilogram values converted to tonnes.

    Rows with a missing or unknown unit are counted, and treated as tonnes in both totals.
    """
    return (
        filter_reportable(clean_df)
        .groupBy("section", "substance", "year")
        .agg(
            count_if(has_unit(*KILOGRAM_UNITS)).alias("kilogram_rows"),
            count_if(~has_unit(*TONNE_UNITS, *KILOGRAM_UNITS)).alias(
                "unknown_unit_rows"
            ),
            F.sum("value").alias("loaded_t"),
            F.sum(value_in_tonnes()).alias("corrected_t"),
        )
    )


def release_diff(stored_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return the measurement keys whose row count or exact sum a new release would change.

    Both sides are unioned and aggregated together, which matches null keys and allows partial
    aggregation before the shuffle.
    """
    is_new, value = col("is_new"), col("value")
    old_df = stored_df.where(is_finite(value)).select(
        *FACT_COLUMNS, lit(False).alias("is_new")
    )
    comparison_df = (
        old_df.union(clean_df.select(*FACT_COLUMNS, lit(True)))
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            count_if(~is_new).alias("old_rows"),
            count_if(is_new).alias("new_rows"),
            exact_sum(when(~is_new, value)).alias("old_tonnes"),
            exact_sum(when(is_new, value)).alias("new_tonnes"),
        )
    )
    status = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return comparison_df.where(
        "old_rows != new_rows OR old_tonnes != new_tonnes"
    ).select(
        *MEASUREMENT_KEY,
        status.alias("status"),
        "old_rows",
        "new_rows",
        col("old_tonnes").cast("double"),
        col("new_tonnes").cast("double"),
    )
