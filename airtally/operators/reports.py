"""Emissions report tables. The first column of each is the scope's `by` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    isnotnull,
    lag,
    lit,
    rint,
    size,
    try_divide,
    when,
    xxhash64,
)

from airtally.functions.labels import kilotonnes_text, signed_percent_text
from airtally.functions.measures import (
    combine_tonnes,
    to_kilotonnes,
    percent_change,
    round_scaled,
    trend_label,
)
from airtally.functions.predicates import all_not_null
from airtally.operators.joins import join_lookup
from airtally.operators.ranking import (
    find_threshold_crossings,
    top_per_group,
    with_position,
)
from airtally.operators.scopes import Scope
from airtally.operators.selection import DISTRICT, REGION
from airtally.operators.view import sum_measures

TOP_LOCATIONS = 15
TOP_DISTRICTS = 20

_RANK_COLUMN = {REGION: "region_rank", DISTRICT: "district_rank"}
_DETAIL_PLACE_COLUMNS = {REGION: (REGION,), DISTRICT: (REGION, DISTRICT)}
_DETAIL_GROUP_COLUMNS = ("code", "indicator", "substance", "substance_display", "year")


def headline_figures(scope: Scope) -> DataFrame:
    """Compute total emissions, the mean per location, and distinct location and year counts.

    The scope must be `per_selection`, since the selection's level sets the location granularity.
    Districts are identified by name only. Rows with a null location are included in the total but
    not the mean.
    """
    location = when(col("by_region"), col(REGION)).otherwise(col(DISTRICT))
    sums_df = scope.sums("by_region", REGION, DISTRICT, "year").withColumn(
        "location", location
    )
    tonnes_with_location = F.sum(when(isnotnull("location"), col("tonnes")))
    metrics_df = sums_df.groupBy(scope.by).agg(
        to_kilotonnes(F.sum("tonnes")).alias("total_kt"),
        to_kilotonnes(
            try_divide(tonnes_with_location, count_distinct("location"))
        ).alias("mean_kt"),
        count_distinct("location").alias("location_count"),
        count_distinct("year").alias("year_count"),
    )
    return metrics_df.select(
        "*",
        kilotonnes_text(col("total_kt")).alias("total_text"),
        kilotonnes_text(col("mean_kt")).alias("mean_text"),
    )


def sum_tonnes_by(scope: Scope, *keys: str) -> DataFrame:
    """Sum tonnes by `keys`, excluding rows where any key is null."""
    return scope.breakdown(*keys).select(scope.by, *keys, "tonnes")


def top_locations_by_substance(
    scope: Scope, level: str, count: int = TOP_LOCATIONS
) -> DataFrame:
    """Return the highest-emitting regions or district names, broken down by substance label.

    Ties are broken by name in ascending order.
    """
    top_df = _filter_top_names(
        scope.breakdown(level, "substance_display"), scope.by, level, count
    )
    rank = col("rank").alias(_RANK_COLUMN[level])
    return top_df.select(scope.by, level, rank, "substance_display", _exact_as_tonnes())


def top_regions_by_substance(scope: Scope, count: int = TOP_LOCATIONS) -> DataFrame:
    """Build the main chart data: `top_locations_by_substance` for regions, with a series count."""
    return with_series_count(top_locations_by_substance(scope, REGION, count), scope.by)


def main_charts(scope: Scope, count: int = TOP_LOCATIONS) -> DataFrame:
    """Build the main chart data and overall total for each selection in a `per_selection` scope.

    Multi-year selections use the year as `axis` and show every year. Others use the selection's
    level and show the highest-emitting names, with ties broken by name in ascending order.
    """
    by_year = col("several_years")
    by_region = col("by_region")
    years_df = scope.totals("several_years", "year", "substance_display").where(by_year)
    places_df = scope.totals(
        "several_years", "by_region", REGION, DISTRICT, "substance_display"
    )
    axes = (
        (years_df, lit("year"), col("year").cast("string")),
        (
            places_df.where(~by_year),
            when(by_region, REGION).otherwise(DISTRICT),
            when(by_region, col(REGION)).otherwise(col(DISTRICT)),
        ),
    )
    years_df, places_df = (
        df.groupBy(
            scope.by, axis.alias("axis"), value.alias("axis_value"), "substance_display"
        )
        .agg(F.sum("exact_tonnes").alias("exact_tonnes"))
        .where(all_not_null("axis_value"))
        for df, axis, value in axes
    )
    chart_df = years_df.union(
        _filter_top_names(places_df, scope.by, "axis_value", count).select(
            years_df.columns
        )
    )
    totals_df = scope.totals().select(
        scope.by, to_kilotonnes(col("exact_tonnes")).alias("total_kt")
    )
    return join_lookup(chart_df, totals_df, [scope.by]).select(
        scope.by,
        "axis",
        "axis_value",
        "substance_display",
        _exact_as_tonnes(),
        "total_kt",
    )


def with_series_count(chart_df: DataFrame, report_col: str) -> DataFrame:
    """Add the distinct substance label count per report. Intended for small, chart-sized tables."""
    labels = collect_set("substance_display").over(Window.partitionBy(report_col))
    return chart_df.withColumn("series_count", size(labels))


def region_totals(scope: Scope) -> DataFrame:
    """Return the total for each region, ranked in ascending order."""
    ranked_df = with_position(
        scope.breakdown(REGION), ["exact_tonnes", REGION], [scope.by]
    )
    return ranked_df.select(scope.by, REGION, _exact_as_tonnes(), "position")


def top_districts(scope: Scope, count: int = TOP_DISTRICTS) -> DataFrame:
    """Return the highest-emitting districts, identified by both region and district name."""
    order_by = [desc("exact_tonnes"), REGION, DISTRICT]
    districts_df = scope.breakdown(REGION, DISTRICT)
    top_df = top_per_group(districts_df, [scope.by], order_by, count, "district_rank")
    return top_df.select(
        scope.by, REGION, DISTRICT, _exact_as_tonnes(), "district_rank"
    )


def totals_by_code(scope: Scope) -> DataFrame:
    """Return the total for each indicator code and description, ranked in descending order."""
    order_by = [desc("exact_tonnes"), "code", "indicator"]
    ranked_df = with_position(
        scope.breakdown("code", "indicator"), order_by, [scope.by]
    )
    return ranked_df.select(
        scope.by, "code", "indicator", _exact_as_tonnes(), "position"
    )


def annual_series_by_substance(scope: Scope) -> DataFrame:
    """Return yearly tonnes per substance label. Missing years are not filled in."""
    return with_series_count(
        sum_tonnes_by(scope, "year", "substance_display"), scope.by
    )


def annual_series_by_code(scope: Scope) -> DataFrame:
    """Return yearly tonnes per indicator code and description."""
    return sum_tonnes_by(scope, "year", "code", "indicator")


def yearly_changes(scope: Scope) -> DataFrame:
    """Compare each substance's yearly total with its previous available year, to one decimal place.

    `trend` uses the unrounded change, so +0.01% is shown as 0.0 but classified as growth.
    """
    series_window = Window.partitionBy(scope.by, "substance").orderBy("year")
    change_pct = percent_change(col("exact_tonnes"), col("previous"))
    return (
        scope.breakdown("substance", "year")
        .withColumn("previous_year", lag("year").over(series_window))
        .withColumn("previous", lag("exact_tonnes").over(series_window))
        .where(isnotnull("previous_year"))
        .select(
            scope.by,
            "substance",
            "year",
            "previous_year",
            round_scaled(change_pct, 1).alias("change_pct"),
            round_scaled(col("exact_tonnes"), 1).alias("tonnes"),
            trend_label(change_pct).alias("trend"),
        )
    )


def year_over_year(
    scope: Scope, labels: DataFrame, *, change_text: bool = False
) -> DataFrame:
    """Return `yearly_changes` with substance labels and, optionally, the change as signed text."""
    changes_df = yearly_changes(scope)
    report_col, substance_col, *metric_cols = changes_df.columns
    if change_text:
        metric_cols.append(signed_percent_text(col("change_pct")).alias("change_text"))
    label = coalesce("label", substance_col).alias("label")
    return changes_df.join(labels, substance_col, "left").select(
        report_col, substance_col, label, *metric_cols
    )


def trend_tally(scope: Scope) -> DataFrame:
    """Count the positive, negative and zero yearly changes after rounding."""
    change_pct = col("change_pct")
    return (
        yearly_changes(scope)
        .groupBy(scope.by)
        .agg(
            count_if(change_pct > 0).alias("growth_count"),
            count_if(change_pct < 0).alias("decline_count"),
            count_if(change_pct == 0).alias("unchanged_count"),
        )
    )


def detail_table(scope: Scope, level: str) -> DataFrame:
    """Return totals per place, indicator, substance and year.

    Tonnes are rounded to two decimal places and kilotonnes to three.
    """
    group_keys = (*_DETAIL_PLACE_COLUMNS[level], *_DETAIL_GROUP_COLUMNS)
    exact_tonnes = col("exact_tonnes")
    return scope.breakdown(*group_keys).select(
        scope.by,
        *group_keys,
        round_scaled(exact_tonnes, 2).alias("tonnes"),
        round_scaled(to_kilotonnes(exact_tonnes), 3).alias("kilotonnes"),
    )


def detail_statistics(scope: Scope, key: str) -> DataFrame:
    """Compute `cell_statistics` for the district and region detail tables.

    The view is aggregated once by district, and those sums are rolled up to regions.
    """
    group_keys = [REGION, *_DETAIL_GROUP_COLUMNS]
    # Descriptions are only used as grouping keys here, so replace the long strings with a hash.
    districts_df = (
        scope.sums(DISTRICT, *group_keys)
        .where(all_not_null(*group_keys))
        .withColumns({"indicator": xxhash64("indicator"), "by_region": lit(False)})
    )
    regions_df = sum_measures(districts_df, [scope.by, *group_keys]).withColumn(
        "by_region", lit(True)
    )
    return cell_statistics(
        districts_df.unionByName(regions_df, allowMissingColumns=True), scope.by, key
    )


def cell_statistics(sums_df: DataFrame, report_col: str, key: str) -> DataFrame:
    """Compute the sum, mean, exact median and maximum of the detail rows per level and `key`.

    `sums_df` must contain the detail rows' underlying sums and `by_region`. Values are rounded to
    whole hundredths of a tonne to match the detail table, so every statistic is exact before it is
    rounded to one decimal place.
    """
    group_keys = [report_col, "level", key]
    by_region = col("by_region")
    has_detail_keys = all_not_null(REGION, *_DETAIL_GROUP_COLUMNS) & (
        by_region | all_not_null(DISTRICT)
    )
    tonnes = combine_tonnes(col("whole_tonnes"), col("grams")).cast("double")
    details_df = sums_df.select(
        report_col,
        when(by_region, REGION).otherwise(DISTRICT).alias("level"),
        key,
        when(has_detail_keys, rint(tonnes * 100)).alias("hundredths"),
    )
    contains_median = F.expr(
        "2 * rows_before <= group_rows AND 2 * rows_through >= group_rows"
    )
    contains_max = F.expr("rows_through = group_rows")
    median_candidate = when(contains_median, col("hundredths"))
    statistics = {
        "sum_t": F.max("group_sum") / 100,
        "mean_t": F.max("group_sum") / (F.max("group_rows") * 100),
        "median_t": (F.min(median_candidate) + F.max(median_candidate)) / 200,
        "max_t": F.max("hundredths") / 100,
    }
    return (
        find_threshold_crossings(
            details_df, group_keys, "hundredths", contains_median | contains_max
        )
        .groupBy(*group_keys)
        .agg(*(round_scaled(expr, 1).alias(name) for name, expr in statistics.items()))
    )


def _filter_top_names(
    df: DataFrame, report_col: str, name_col: str, count: int
) -> DataFrame:
    """Keep the rows for each report's top `count` names by total, adding the name's `rank`.

    All rows for a name share one dense rank, so Spark can apply the limit in each task before
    shuffling by report.
    """
    name_total = F.sum("exact_tonnes").over(Window.partitionBy(report_col, name_col))
    rank = dense_rank().over(
        Window.partitionBy(report_col).orderBy(desc("name_total"), name_col)
    )
    ranked_df = df.withColumn("name_total", name_total).withColumn("rank", rank)
    return ranked_df.where(col("rank") <= count)


def _exact_as_tonnes() -> Column:
    return col("exact_tonnes").cast("double").alias("tonnes")
