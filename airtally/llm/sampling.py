"""Deterministic, size-limited sampling for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def is_sampled(df: DataFrame, sample_size: int, *key: str) -> Column:
    """Return a predicate that selects about `sample_size` rows, or all rows if there are fewer.

    Selection uses only a hash of `key`, so it needs no shuffle and is stable across task retries.
    """
    return pmod(xxhash64(lit("sample"), *key), lit(max(df.count(), 1))) < sample_size
