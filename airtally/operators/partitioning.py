"""Partition sizing that keeps the data per task constant as the fact table grows.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. A fact takes a few bytes on disk but hundreds in a hash table or when joined to its labels,
so stages that hold about one row per fact set their own partition count.
"""

import math

from pyspark.sql import DataFrame

# About 400,000 facts in Parquet.
STORED_BYTES_PER_TASK = 3_000_000


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate one task per `STORED_BYTES_PER_TASK` of source data, with at least one per core.

    Falls back to the session's shuffle partition count if a source table's size is unknown.
    """
    spark = rows.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    source_bytes = _estimate_source_bytes(rows)
    if source_bytes >= sql_conf.defaultSizeInBytes():
        return sql_conf.numShufflePartitions()
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(source_bytes / STORED_BYTES_PER_TASK),
    )


def fits_shuffle_partitions(rows: DataFrame) -> bool:
    """Check if an even shuffle of `rows` keeps each partition within `STORED_BYTES_PER_TASK`."""
    num_partitions = (
        rows.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    return _estimate_source_bytes(rows) <= num_partitions * STORED_BYTES_PER_TASK


def _estimate_source_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
