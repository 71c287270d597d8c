"""Time-weighted history for estimating a series' value in a target year from its other years.

Emissions vary multiplicatively, so all calculations are in log space. To keep outliers such as unit
errors or duplicate returns from distorting an estimate, each year's value is first clipped to within
a fixed distance of the series median.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, percentile, when

from airtally.operators.ranking import window_by
from airtally.schemas import SERIES_KEY

TARGET_KEY = (*SERIES_KEY, "target_year")

# Exponential decay factor applied to the weight for each year of distance from the target year.
YEARLY_DECAY = 0.6
# Maximum deviation from the median in log space, equivalent to a factor of e.
MAX_LOG_DEVIATION = 1.0

_MAX_YEAR_DISTANCE = 50


def years_to_target() -> Column:
    """Return the years from an observation to its target year; negative for later observations."""
    return col("target_year").cast("double") - col("year")


def with_weighted_history(observations: DataFrame, is_usable: Column) -> DataFrame:
    """Add `evidence` (the clipped `log_tonnes`) and its `weight`. Both are null for unusable rows.

    `observations` has one row per series, `target_year` and `year`. Each series' output rows are
    ordered by year, so sums over them are deterministic.
    """
    history_window = (
        window_by(*TARGET_KEY)
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    log_tonnes = when(is_usable, col("log_tonnes"))
    median = col("median")
    distance = least(F.abs(years_to_target()), lit(_MAX_YEAR_DISTANCE))
    return observations.withColumn(
        "median", percentile(log_tonnes, 0.5).over(history_window)
    ).withColumns(
        {
            "evidence": when(is_usable, median + clip_deviation(log_tonnes - median)),
            "weight": when(is_usable, exp(distance * math.log(YEARLY_DECAY))),
        }
    )


def clip_deviation(log_ratio: Column) -> Column:
    """Clip a log ratio to the range [-`MAX_LOG_DEVIATION`, `MAX_LOG_DEVIATION`]."""
    return least(greatest(log_ratio, lit(-MAX_LOG_DEVIATION)), lit(MAX_LOG_DEVIATION))


def time_weighted_mean(value: Column) -> Column:
    """Return the weighted mean over usable years, favouring those closest to the target year."""
    return F.sum(col("weight") * value) / F.sum("weight")
