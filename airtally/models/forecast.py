"""One-year-ahead emissions forecasts for each territory.

The baseline is a series' recent level. A single ridge regression pooled over all series learns a
correction from the series' own trend, its substance's trend, its long-run level and its last
observation. It is trained on forecasts of the most recent year before the target year.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    max_by,
    nullif,
    regr_slope,
    when,
    zeroifnull,
)

from airtally.functions.measures import exact_sum
from airtally.functions.predicates import all_not_null
from airtally.models.history import (
    TARGET_KEY,
    clip_deviation,
    time_weighted_mean,
    with_weighted_history,
    years_to_target,
)
from airtally.operators.joins import join_lookup
from airtally.operators.view import filter_series_facts
from airtally.schemas import SERIES_KEY
from airtally.sources.scratch import materialize

MIN_HISTORY_YEARS = 3
FEATURE_COLUMNS = ("own_trend", "peer_trend", "long_run_gap", "last_gap")

# Fixed penalties regularize strongly with few series and matter less as the number grows.
_INTERCEPT_RIDGE, _WEIGHT_RIDGE = 9.0, 0.2
# Distributed floating-point sums vary slightly between runs; rounding keeps the weights stable.
_WEIGHT_DIGITS = 4


@dataclass(frozen=True)
class Correction:
    """A linear correction to the baseline, with one fitted weight for each of `FEATURE_COLUMNS`."""

    intercept: float
    weights: tuple[float, ...]

    @classmethod
    def learn(cls, training_data: DataFrame) -> "Correction":
        """Fit on series with a known target-year value. Empty input gives a zero correction.

        One aggregation builds the normal equations, whose size depends only on the feature count.
        """
        regressors = [lit(1.0), *map(col, FEATURE_COLUMNS)]
        residual = clip_deviation(log("actual_t") - col("level"))
        products = [
            zeroifnull(F.sum(a * b))
            for a in regressors
            for b in (*regressors, residual)
        ]
        sums = np.reshape(
            training_data.agg(array(*products)).first()[0], (len(regressors), -1)
        )
        ridge = np.diag([_INTERCEPT_RIDGE, *[_WEIGHT_RIDGE] * len(FEATURE_COLUMNS)])
        coefficients = np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1])
        intercept, *weights = coefficients.round(_WEIGHT_DIGITS).tolist()
        return cls(intercept, tuple(weights))

    def forecast(self) -> Column:
        """Return the forecast in tonnes for each row of `build_series_features`."""
        terms = [
            col(feature) * weight
            for feature, weight in zip(FEATURE_COLUMNS, self.weights)
        ]
        return exp(col("level") + clip_deviation(sum(terms, lit(self.intercept))))


def backtest(facts: DataFrame) -> DataFrame:
    """Forecast the latest year from earlier years, alongside the actual and last observed values."""
    test_year, training_year = _get_latest_years(facts)
    return _compute_forecasts(facts, test_year, training_year).where(
        all_not_null("actual_t")
    )


def forecast_next_year(facts: DataFrame) -> DataFrame:
    """Forecast one year ahead for every series that reported in the latest year."""
    latest_year, _ = _get_latest_years(facts)
    return _compute_forecasts(
        facts, latest_year + 1, latest_year, active_in=latest_year
    ).drop("actual_t")


def build_series_features(facts: DataFrame, target_years: list[int]) -> DataFrame:
    """Compute `level` and `FEATURE_COLUMNS` per series and target year, using only earlier years."""
    value = col("value")
    year = col("year")
    target_year = col("target_year")
    # The exact sum rounds totals below half a gram to 0, whose log is undefined, so fall back to
    # the floating-point sum.
    tonnes = coalesce(nullif(exact_sum(value).cast("double"), lit(0.0)), F.sum(value))
    observations = (
        filter_series_facts(facts)
        .groupBy(*SERIES_KEY, "year")
        .agg(tonnes.alias("tonnes"))
        .withColumn("log_tonnes", log("tonnes"))
        .repartition(*SERIES_KEY)
        .withColumn("target_year", explode(lit(target_years)))
        .where(year <= target_year)
    )
    clipped_log_tonnes = col("evidence")
    earlier_year = when(year < target_year, year)
    level = time_weighted_mean(clipped_log_tonnes)
    history_stats = (
        with_weighted_history(observations, year < target_year)
        .groupBy(*TARGET_KEY)
        .agg(
            count(clipped_log_tonnes).alias("history_years"),
            F.max(when(year == target_year, col("tonnes"))).alias("actual_t"),
            F.max(earlier_year).alias("last_year"),
            max_by("tonnes", earlier_year).alias("last_t"),
            level.alias("level"),
            time_weighted_mean(years_to_target()).alias("level_age"),
            regr_slope(clipped_log_tonnes, year).alias("slope"),
            (avg(clipped_log_tonnes) - level).alias("long_run_gap"),
            (max_by(clipped_log_tonnes, earlier_year) - level).alias("last_gap"),
        )
        .where(col("history_years") >= MIN_HISTORY_YEARS)
    )
    history_stats = materialize(history_stats, "histories")
    peer_key = ["substance", "target_year"]
    mean_slope = exact_sum(col("slope")).cast("double") / count("*")
    peer_slopes = history_stats.groupBy(*peer_key).agg(mean_slope.alias("peer_slope"))
    return join_lookup(
        history_stats, materialize(peer_slopes, "peers"), peer_key
    ).withColumns(
        {
            "own_trend": col("slope") * col("level_age"),
            "peer_trend": col("peer_slope") * col("level_age"),
        }
    )


def _compute_forecasts(
    facts: DataFrame,
    forecast_year: int,
    training_year: int,
    active_in: int | None = None,
) -> DataFrame:
    features = build_series_features(facts, [training_year, forecast_year])
    target_year = col("target_year")
    correction = Correction.learn(
        features.where((target_year == training_year) & all_not_null("actual_t"))
    )
    scoring_data = features.where(target_year == forecast_year)
    if active_in is not None:
        scoring_data = scoring_data.where(col("last_year") == active_in)
    forecast = correction.forecast().alias("forecast_t")
    return scoring_data.select(
        *SERIES_KEY, target_year.alias("year"), "actual_t", "last_t", forecast
    )


def _get_latest_years(facts: DataFrame) -> tuple[int, int]:
    """Return the two latest years with data, padding with placeholder years that match no rows."""
    rows = (
        filter_series_facts(facts)
        .select("year")
        .distinct()
        .orderBy(desc("year"))
        .take(2)
    )
    latest_year = rows[0].year if rows else 0
    return latest_year, rows[1].year if len(rows) > 1 else latest_year - 1
