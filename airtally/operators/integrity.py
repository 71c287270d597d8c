"""Referential integrity checks for facts and dimensions. Storage enforces no key constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from airtally.functions.measures import sum_where
from airtally.functions.predicates import is_reportable
from airtally.star import Star

SAMPLE_ROWS = 2


def key_usage(star: Star) -> DataFrame:
    """Count dimension and fact rows and sum tonnes per `dimension` and `key`, including null keys.

    The facts are scanned once for all three keys and combined with the dimensions by a union and
    aggregation instead of a join, so each task shuffles only one row even for a heavily skewed key.
    """
    dimensions = [
        (star.names.indicators, star.indicators, "code"),
        (star.names.substances, star.substances, "substance"),
        (star.names.locations, star.locations, "oktmo_code"),
    ]
    fact_keys = [col(key).alias(name) for name, _, key in dimensions]
    fact_keys_df = star.facts.unpivot("value", fact_keys, "dimension", "key").select(
        "dimension", "key", lit(True).alias("is_fact"), "value"
    )
    dimension_key_dfs = [
        df.select(lit(name), key, lit(False), lit(None)) for name, df, key in dimensions
    ]
    value = col("value")
    return (
        reduce(DataFrame.union, dimension_key_dfs, fact_keys_df)
        .groupBy("dimension", "key")
        .agg(
            count_if(~col("is_fact")).alias("dimension_rows"),
            count_if("is_fact").alias("fact_rows"),
            F.sum(value).alias("tonnes"),
            count_if(is_reportable(value)).alias("reported_rows"),
            sum_where(is_reportable(value), value).alias("reported_tonnes"),
        )
    )


def orphan_keys(star: Star) -> DataFrame:
    """Return the non-null fact keys missing from a dimension, with their row counts and tonnes."""
    orphans_df = key_usage(star).where(_is_orphan())
    return orphans_df.select(
        "dimension", col("key").alias("missing_key"), "fact_rows", "tonnes"
    )


def fanout_audit(star: Star) -> DataFrame:
    """Return duplicate indicator and location keys and the tonnes their fan-out adds to the view."""
    causes_fanout = (col("dimension") != star.names.substances) & (
        col("dimension_rows") > 1
    )
    return (
        key_usage(star)
        .where(isnotnull("key") & causes_fanout)
        .select(
            "dimension",
            col("key").alias("dimension_key"),
            "dimension_rows",
            col("reported_rows").alias("fact_rows"),
            col("reported_tonnes").alias("tonnes"),
            (col("reported_tonnes") * (col("dimension_rows") - 1)).alias(
                "extra_tonnes"
            ),
        )
    )


def table_profile(star: Star) -> DataFrame:
    """Return each table's row count, columns, and key and missing key counts, even if it is empty.

    `key_count` is the number of distinct keys in a dimension, or distinct territories in the facts.
    `missing_keys_not_in` follows SQL `NOT IN` semantics: it is 0 if the dimension has a null key.
    """
    names = star.names
    has_key = isnotnull("key")
    in_dimension = col("dimension_rows") > 0
    dimension_stats_df = (
        key_usage(star)
        .groupBy("dimension")
        .agg(
            F.sum("dimension_rows").alias("dimension_rows"),
            count_if(has_key & in_dimension).alias("dimension_keys"),
            bool_or(~has_key & in_dimension).alias("lists_null"),
            F.sum("fact_rows").alias("fact_rows"),
            count_if(has_key & (col("fact_rows") > 0)).alias("fact_keys"),
            count_if(_is_orphan()).alias("orphans"),
            F.sum("tonnes").alias("tonnes"),
        )
    )
    # Every fact is counted under every dimension, so the fact table can reuse the locations row.
    table_structs = [
        struct(
            lit(name).alias("table_name"),
            lit(names.locations if name == names.facts else name).alias("dimension"),
            lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in star.tables().items()
    ]
    tables_df = star.facts.sparkSession.range(1, numPartitions=1).select(
        inline(array(*table_structs))
    )

    is_fact_table = col("table_name") == names.facts
    row_count = _coalesce_zero(
        when(is_fact_table, col("fact_rows")).otherwise(col("dimension_rows"))
    )
    key_count = _coalesce_zero(
        when(is_fact_table, col("fact_keys")).otherwise(col("dimension_keys"))
    )
    orphan_count = col("orphans")
    return tables_df.join(dimension_stats_df, "dimension", "left").select(
        "table_name",
        row_count.alias("row_count"),
        "column_names",
        (row_count == 0).alias("is_empty"),
        key_count.alias("key_count"),
        when(~is_fact_table, _coalesce_zero(orphan_count)).alias("missing_keys"),
        when(
            ~is_fact_table, _coalesce_zero(when(~col("lists_null"), orphan_count))
        ).alias("missing_keys_not_in"),
        when(is_fact_table, col("tonnes")).alias("tonnes"),
    )


def size_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Return the subset of `table_profile` columns that applies to any table."""
    return df.agg(
        lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        lit(",".join(df.columns)).alias("column_names"),
        (F.count("*") == 0).alias("is_empty"),
    )


def table_samples(star: Star, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first rows of each table as JSON, sorted by all columns for determinism."""
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("sample")
    sample_dfs = [
        df.orderBy(*map(asc_nulls_last, df.columns))
        .limit(num_rows)
        .select(lit(name).alias("table_name"), row_json)
        for name, df in star.tables().items()
    ]
    return reduce(DataFrame.union, sample_dfs)


def _is_orphan() -> Column:
    return isnotnull("key") & (col("dimension_rows") == 0)


def _coalesce_zero(count: Column) -> Column:
    return coalesce(count, lit(0))
