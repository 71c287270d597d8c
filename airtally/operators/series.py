"""Time series analysis of yearly totals.

Facts are always aggregated by year before applying an ordered window. Each window partition
therefore has one row per year, even for a city that reports one row per plant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
)

from airtally.functions.measures import (
    exact_sum,
    percent_change,
    sum_where,
    trend_label,
)
from airtally.functions.predicates import all_not_null
from airtally.operators.ranking import top_per_group, window_by
from airtally.operators.scopes import Scope
from airtally.operators.view import filter_series_facts
from airtally.schemas import SERIES_KEY

OUTLIER_FACTOR = 10
OUTLIER_MIN_YEARS = 5
TREND_MIN_YEARS = 3
TOP_CONTRIBUTORS = 3


def yearly_totals(facts: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Apply `filter_series_facts` and compute the exact `total` per series and year."""
    return (
        filter_series_facts(facts)
        .groupBy(*series_keys, "year")
        .agg(exact_sum(col("value")).alias("total"))
    )


def territory_year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each territory's yearly total per substance with its previous available year."""
    series_keys = ["section", "oktmo_code", "substance"]
    year_window = window_by(*series_keys).orderBy("year")
    change = percent_change(col("tonnes"), col("previous_tonnes"))
    return (
        yearly_totals(facts, series_keys)
        .select(*series_keys, "year", col("total").cast("double").alias("tonnes"))
        .select(
            *series_keys,
            "year",
            lag("year").over(year_window).alias("previous_year"),
            "tonnes",
            lag("tonnes").over(year_window).alias("previous_tonnes"),
        )
        .where(all_not_null("previous_year"))
        .withColumns({"change_pct": change, "trend": trend_label(change)})
    )


def like_for_like_change(facts: DataFrame) -> DataFrame:
    """Split each substance's yearly change into like-for-like change and coverage change.

    Territories that report in both years are matched; the others entered or left. No self-join is
    needed: a territory is matched if its own previous year is the substance's previous year.
    """
    group_keys = ["section", "substance"]
    territory_window = window_by(*group_keys, "oktmo_code").orderBy("year")
    cohorts = (
        yearly_totals(facts, [*group_keys, "oktmo_code"])
        .withColumn("since", lag("year").over(territory_window))
        .withColumn("before", lag("total").over(territory_window))
        .groupBy(*group_keys, "year", "since")
        .agg(
            F.count("*").alias("size"),
            F.sum("total").alias("now"),
            F.sum("before").alias("then"),
        )
    )
    substance_window = Window.partitionBy(*group_keys).orderBy("year")
    substance_totals = (
        cohorts.groupBy(*group_keys, "year")
        .agg(
            F.sum("now").alias("total"),
            F.max(struct("since", "size", "now", "then")).alias("latest"),
        )
        .withColumn("previous_year", lag("year").over(substance_window))
        .withColumn("previous_total", lag("total").over(substance_window))
        .where(all_not_null("previous_year"))
    )
    is_matched = col("latest.since") == col("previous_year")
    matched_count, matched_current, matched_previous = (
        when(is_matched, col("latest")[name]).otherwise(0)
        for name in ("size", "now", "then")
    )
    return substance_totals.select(
        *group_keys,
        "year",
        "previous_year",
        matched_count.alias("matched_count"),
        matched_current.cast("double").alias("matched_t"),
        matched_previous.cast("double").alias("matched_previous_t"),
        (col("total") - matched_current).cast("double").alias("entered_t"),
        (col("previous_total") - matched_previous).cast("double").alias("left_t"),
        percent_change(matched_current, matched_previous, without_base=None).alias(
            "change_pct"
        ),
    )


def largest_regional_changes(scope: Scope, top_n: int = TOP_CONTRIBUTORS) -> DataFrame:
    """Return the regions that contribute most to each substance's change from its previous year.

    Each regional total is added to its own year and subtracted from the substance's next available
    year, so no outer join is needed for regions that report in only one of the two years.
    """
    group_keys = [scope.by, "substance"]
    totals = scope.totals("substance", "year", "region").where(all_not_null("year"))
    years = collect_set("year").over(Window.partitionBy(*group_keys))
    year = col("year")
    tonnes = col("exact_tonnes")
    next_year = array_min(F.filter("years", lambda y: y > year))
    previous_year = array_max(F.filter("years", lambda y: y < year))
    contributions = array(
        struct(year, previous_year.alias("previous_year"), tonnes.alias("effect")),
        struct(
            next_year.alias("year"),
            year.alias("previous_year"),
            (-tonnes).alias("effect"),
        ),
    )
    period_keys = [*group_keys, "year", "previous_year"]
    changes = (
        totals.withColumn("years", years)
        .select(*group_keys, "region", inline(contributions))
        .where(all_not_null("region", "year", "previous_year"))
        .groupBy(*period_keys, "region")
        .agg(F.sum("effect").alias("change_t"))
        .where(col("change_t") != 0)
    )
    top = top_per_group(
        changes, period_keys, [F.abs("change_t").desc(), "region"], top_n, "driver_rank"
    )
    return top.withColumn("change_t", col("change_t").cast("double"))


def regional_trend_fit(scope: Scope, min_years: int = TREND_MIN_YEARS) -> DataFrame:
    """Fit a least-squares line to the yearly totals of each region and substance.

    The cross moment uses decimal arithmetic, so a flat trend has a slope of exactly 0.
    """
    year = col("year")
    tonnes = col("exact_tonnes")
    count = F.count("*")
    cross_moment = count * F.sum(year * tonnes) - F.sum(year) * F.sum(tonnes)
    covariance = cross_moment.cast("double") / (count * count)
    slope = try_divide(covariance, var_pop(year))
    r_squared = try_divide(slope * covariance, var_pop(tonnes))
    has_variance = F.min(tonnes) < F.max(tonnes)
    return (
        scope.breakdown("region", "substance", "year")
        .groupBy(scope.by, "region", "substance")
        .agg(
            count.cast("int").alias("year_count"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            (F.sum(tonnes).cast("double") / count).alias("mean_t"),
            slope.alias("slope_t"),
            when(has_variance, least(r_squared, lit(1.0))).alias("r_squared"),
        )
        .where(col("year_count") >= min_years)
    )


def reporting_gaps(facts: DataFrame) -> DataFrame:
    """Find ranges of missing years per territory and substance. Any value counts as a report."""
    series_keys = ["section", "substance", "oktmo_code"]
    next_year = lead("year").over(window_by(*series_keys).orderBy("year"))
    year = col("year")
    last_missing = col("following") - 1
    return (
        facts.where(all_not_null("oktmo_code", "year"))
        .select(*series_keys, "year")
        .distinct()
        .withColumn("following", next_year)
        .where(last_missing > year)
        .select(
            *series_keys,
            (year + 1).alias("first_missing_year"),
            last_missing.alias("last_missing_year"),
            (last_missing - year).alias("missing_years"),
        )
    )


def series_outliers(
    facts: DataFrame, factor: int = OUTLIER_FACTOR, min_years: int = OUTLIER_MIN_YEARS
) -> DataFrame:
    """Find yearly totals more than `factor` times above or below their series' exact median."""
    rank_window = window_by(*SERIES_KEY).orderBy("total")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = col("total")
    year_count = col("year_count")
    # The weight is 2 for the middle row of an odd count, or 1 for each middle row of an even count.
    weight = 2 - F.abs(2 * col("rank") - year_count - 1)
    twice_median = col("twice_median")
    direction = (
        when(2 * total > factor * twice_median, "high")
        .when(2 * factor * total < twice_median, "low")
        .alias("direction")
    )
    return (
        yearly_totals(facts, SERIES_KEY)
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "year_count": F.count("*").over(full_window),
            }
        )
        .where(year_count >= min_years)
        .withColumn(
            "twice_median", sum_where(weight > 0, weight * total).over(full_window)
        )
        .select(
            *SERIES_KEY,
            "year",
            total.cast("double").alias("tonnes"),
            (twice_median.cast("double") / 2).alias("median_t"),
            year_count.cast("int"),
            direction,
        )
        .where(all_not_null("direction"))
    )
