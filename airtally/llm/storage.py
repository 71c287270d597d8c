"""Materialize intermediate results between the steps of an operator."""

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame

from airtally.sources.scratch import materialize, release_materialized

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_STORE_SETTINGS = {
    # Upstream shuffle files are no longer needed once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Avoid sorting by using a shuffled hash join when all partitions of one side fit this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
_INPUT_BYTES_PER_FILE = 4 << 20

_stored_in_call: ContextVar[list[DataFrame]] = ContextVar("stored_in_call")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in shared scratch storage, clean up its shuffle files and return the copy.

    Materializing the aggregated side of a join also lets Spark split skewed keys on the other side.
    """
    conf = df.sparkSession.conf
    # Only restore settings this call changes; another thread may have set the others already.
    previous_conf = {name: conf.get(name) for name in _STORE_SETTINGS}
    changed_keys = [
        name for name in previous_conf if previous_conf[name] != _STORE_SETTINGS[name]
    ]
    try:
        for name in changed_keys:
            conf.set(name, _STORE_SETTINGS[name])
        materialized_df = materialize(df, label)
    finally:
        for name in changed_keys:
            conf.set(name, previous_conf[name])
    _stored_in_call.get([]).append(materialized_df)
    return materialized_df


def store_aggregate(df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregation result, coalescing it to a file count based on its input size.

    One tiny file per shuffle partition would be slow to write and read, and the footers alone could
    make the result too large to broadcast. Not suitable for joins, because a coalesced task retains
    the hash table of every partition until it finishes.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    num_files = max(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _INPUT_BYTES_PER_FILE,
    )
    return store(df.coalesce(min(num_files, 2**31 - 1)), label)


def frees_scratch(operator: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate an operator to release its materialized DataFrames on exit, except one it returns."""

    @wraps(operator)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        materialized_dfs, result = [], None
        token = _stored_in_call.set(materialized_dfs)
        try:
            result = operator(*args, **kwargs)
            return result
        finally:
            _stored_in_call.reset(token)
            release_materialized(*(df for df in materialized_dfs if df is not result))

    return wrapper
