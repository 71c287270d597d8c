"""Approximate aggregates using mergeable sketches, shuffling only one sketch per task and group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    percentile_approx,
    xxhash64,
)

from airtally.operators.view import filter_series_facts, filter_reportable

COUNT_ERROR = 0.02
QUANTILE_ACCURACY = 1000
QUANTILES = {"median_t": 0.5, "p90_t": 0.9, "p99_t": 0.99}


def approx_territory_counts(
    facts: DataFrame, relative_error: float = COUNT_ERROR
) -> DataFrame:
    """Estimate distinct emitting territories per substance, by year and overall (null year)."""
    group_keys = ["section", "substance"]
    return (
        filter_series_facts(facts)
        .groupingSets([[*group_keys, "year"], group_keys], *group_keys, "year")
        .agg(
            count("*").alias("row_count"),
            approx_count_distinct("oktmo_code", relative_error).alias(
                "territory_estimate"
            ),
        )
    )


def approx_value_quantiles(
    facts: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate `QUANTILES` of individual measurements, with rank error at most n / `accuracy`."""
    estimates = percentile_approx("value", list(QUANTILES.values()), accuracy)
    group_keys = ["section", "substance"]
    # Spark sorts this aggregate's input, and a leading hash key speeds that up (see `window_by`).
    return (
        filter_reportable(facts)
        .groupBy(xxhash64(*group_keys).alias("key_hash"), *group_keys)
        .agg(
            count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("value").alias("max_t"),
        )
        .drop("key_hash")
    )
