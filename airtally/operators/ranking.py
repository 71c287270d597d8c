"""Row numbering, top-k and exact order statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    lit,
    log1p,
    row_number,
    xxhash64,
)

from airtally.operators.joins import join_lookup
from airtally.sources.scratch import materialize

# Values are bucketed on a log scale. At this resolution a bucket has a relative width of 1.6%,
# and a group has at most 4,000 buckets regardless of its size.
_BUCKETS_PER_E_FOLD = 64
_SMALLEST_STEP = 1e-6


def window_by(*keys: str) -> WindowSpec:
    """Build a window partitioned by `keys`, optimized for many groups (e.g. one per series).

    Spark's sort compares later keys only when two rows tie on the first. A leading hash makes ties
    rare, whereas a low-cardinality leading key such as section would tie on most comparisons.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def top_per_group(
    rows: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the top `count` rows of each group, numbered from 1 in the column named by `rank`.

    Spark applies the limit in each task before the shuffle, so groups can be of any size.
    """
    window = window_by(*group_keys).orderBy(*order_by)
    return rows.withColumn(rank, row_number().over(window)).where(col(rank) <= count)


def with_position(
    entries: DataFrame, order_by: Sequence[Column | str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a `position` column with the 1-based row number within each group.

    Each group is sorted in a single task. Use this for deduplicated, low-cardinality values from
    the reporting form (sections, codes, substances, regions), not for facts or territories.
    """
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    return entries.withColumn("position", row_number().over(window))


def find_threshold_crossings(
    rows: DataFrame,
    group_keys: Sequence[str],
    value: str,
    predicate: Column,
    *,
    descending: bool = False,
) -> DataFrame:
    """Find the values at which a running total over each sorted group crosses a threshold.

    `predicate` tests whether a range of the sorted values contains a threshold. It may reference
    `rows_before`, `rows_through`, `sum_before`, `sum_through`, `group_rows` and `group_sum`. The
    result has these columns for each distinct matching value. Values must be non-negative, null
    values are ignored, and group keys must be non-null.

    To avoid sorting or shuffling an entire group, the predicate is evaluated on a histogram first,
    then on the distinct values of the matching buckets only.
    """
    direction = desc if descending else asc
    bucket = floor(
        log1p(col(value).cast("double") / _SMALLEST_STEP) * _BUCKETS_PER_E_FOLD
    )
    values_df = rows.select(*group_keys, value, bucket.alias("bucket"))
    bucketed_df = materialize(values_df, "values").dropna(subset=value)
    agg_exprs = [F.count("*").alias("rows"), F.sum(value).alias("sum")]
    bucket_keys = [*group_keys, "bucket"]
    stats_cols = ["rows_before", "sum_before", "group_rows", "group_sum"]

    group_window = Window.partitionBy(*group_keys)
    matching_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*agg_exprs)
        .select(
            *bucket_keys,
            *_running_totals(group_window.orderBy(direction("bucket")), lit(0), lit(0)),
            F.sum("rows").over(group_window).alias("group_rows"),
            F.sum("sum").over(group_window).alias("group_sum"),
        )
        .where(predicate)
        .select(*bucket_keys, *stats_cols)
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(direction(value))
    return (
        join_lookup(
            bucketed_df,
            materialize(matching_buckets_df, "buckets"),
            bucket_keys,
            "inner",
        )
        .groupBy(*bucket_keys, *stats_cols, value)
        .agg(*agg_exprs)
        .select(
            *group_keys,
            value,
            *_running_totals(bucket_window, col("rows_before"), col("sum_before")),
            "group_rows",
            "group_sum",
        )
        .where(predicate)
    )


def _running_totals(
    window: WindowSpec, rows_offset: Column, sum_offset: Column
) -> list[Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = []
    for metric, offset in (("rows", rows_offset), ("sum", sum_offset)):
        inclusive_total = offset + F.sum(metric).over(cumulative_window)
        exclusive_total = inclusive_total - col(metric)
        columns += [
            exclusive_total.alias(f"{metric}_before"),
            inclusive_total.alias(f"{metric}_through"),
        ]
    return columns
