"""Size-aware strategies for joining a large table to a lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from airtally.operators.partitioning import fits_shuffle_partitions
from airtally.sources.scratch import materialize


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= _get_broadcast_threshold(frame.sparkSession)


def materialize_if_large(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup estimated too large to broadcast, so joins are planned on its real size.

    The optimizer's estimate does not account for rows removed by filters and aggregations.
    """
    if (
        fits_broadcast(lookup_df)
        or _get_broadcast_threshold(lookup_df.sparkSession) < 0
    ):
        return lookup_df
    return materialize(lookup_df, "lookup")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join the lookup if it is small enough; otherwise shuffle and let AQE handle skew.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle. Adding a hash of the keys to the join forces that shuffle, even for a lookup just
    aggregated by the same keys, and gives the sort a leading key with few ties. Filter pushdown
    still applies.

    `how` must be inner, left, semi or anti. The join keys must have the same types on both sides.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    df, lookup_df = (
        side.withColumn("key_hash", xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, ["key_hash", *join_keys], how).drop("key_hash")


def with_hash_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Hint a materialized lookup with unique keys as the build side, so the other side is streamed.

    A small lookup is broadcast and a larger one uses a shuffled hash join. Hash tables cannot
    spill, so this falls back to a sort-merge join if individual partitions would be too large.
    """
    if fits_broadcast(lookup_df):
        return broadcast(lookup_df)
    return lookup_df.hint(
        "shuffle_hash" if fits_shuffle_partitions(lookup_df) else "merge"
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
