"""Place name history and spelling variant detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    lag,
    lead,
    min_by,
    regexp_replace,
    struct,
    trim,
    when,
)

from airtally.functions.predicates import is_reportable, all_not_null
from airtally.operators.ranking import window_by
from airtally.schemas import LOCATION_COLUMNS, PLACE_COLUMNS
from airtally.sources.scratch import materialize


def territory_name_history(clean_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 location dimension: one row per territory and period of unchanged names.

    Each year uses the names from its first record. The current version has a null `to_year`.
    """
    _, *place_cols = LOCATION_COLUMNS
    yearly_names_df = (
        clean_df.where(all_not_null("oktmo_code", "year"))
        .groupBy("oktmo_code", "year", *place_cols)
        .agg(F.min("record_no").alias("record_no"))
        .groupBy("oktmo_code", "year")
        .agg(min_by(struct(*place_cols), "record_no").alias("names"))
    )
    window = window_by("oktmo_code").orderBy("year")
    return (
        yearly_names_df.withColumn(
            "continues", col("names").eqNullSafe(lag("names").over(window))
        )
        .where(~col("continues"))
        .select(
            "oktmo_code",
            col("year").alias("from_year"),
            (lead("year").over(window) - 1).alias("to_year"),
            "names.*",
        )
    )


def join_names_as_of_year(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add the place names valid in each row's year using a point-in-time join, without fan-out."""
    periods_df = history_df.withColumnRenamed("oktmo_code", "named_code")
    year = col("year")
    join_condition = (col("oktmo_code") == col("named_code")) & year.between(
        col("from_year"), coalesce("to_year", year)
    )
    return df.join(periods_df, join_condition, "left").select(
        *df.columns, *PLACE_COLUMNS
    )


def dated_district_totals(clean_df: DataFrame) -> DataFrame:
    """Sum yearly tonnes per district using the names valid that year, counting each record once."""
    # Pre-aggregate in a single pass for both the totals and the name history.
    value = col("value")
    preaggregated_df = materialize(
        clean_df.where(all_not_null("oktmo_code", "year"))
        .groupBy("section", "year", *LOCATION_COLUMNS)
        .agg(
            F.min("record_no").alias("record_no"),
            F.sum(when(is_reportable(value), value)).alias("value"),
        ),
        "territory-years",
    )
    territory_totals_df = (
        preaggregated_df.where(all_not_null("value"))
        .groupBy("section", "year", "oktmo_code")
        .agg(F.sum("value").alias("tonnes"))
    )
    return (
        join_names_as_of_year(
            territory_totals_df, territory_name_history(preaggregated_df)
        )
        .groupBy("section", "year", "region", "municipal_district")
        .agg(count("*").alias("territory_count"), F.sum("tonnes").alias("tonnes"))
    )


def spelling_variants(locations_df: DataFrame) -> DataFrame:
    """Find place names that differ from another only in case, whitespace or Unicode form.

    Reports treat these names as distinct. `usual_name` is the spelling with the most location rows.
    """
    normalized_name = trim(regexp_replace("name", r"[\s\p{Z}]+", " "))
    spellings_df = (
        locations_df.unpivot([], list(PLACE_COLUMNS), "level", "name")
        .where(all_not_null("name"))
        .groupBy("level", "name")
        .agg(count("*").alias("location_rows"))
    )
    name_window = Window.partitionBy("level", collate(normalized_name, "UNICODE_CI"))
    most_common_name = min_by("name", struct(-col("location_rows"), "name"))
    return spellings_df.select(
        "*",
        most_common_name.over(name_window).alias("usual_name"),
        count("*").over(name_window).alias("spelling_count"),
    ).where(col("spelling_count") > 1)
