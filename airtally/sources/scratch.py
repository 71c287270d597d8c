"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import re
import tempfile
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is deleted on application exit."""
    return str(_create_temp_folder(spark, label))


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute a DataFrame once, write it to a scratch folder as Parquet and read it back.

    This truncates lineage, survives executor loss and gives the planner size statistics. Filters
    on the `partition_by` columns benefit from partition pruning.
    """
    folder = _create_temp_folder(df.sparkSession, label)
    df.write.parquet(f"{folder}/rows", partitionBy=list(partition_by) or None)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _folders[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that will not be read again; ignore other inputs."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.remove()


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_root(spark), f"airtally-{label}")
