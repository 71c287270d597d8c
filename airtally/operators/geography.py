"""Geographic emission aggregates and data quality diagnostics for the location dimension."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from airtally.functions.measures import GRAM, exact_sum, sum_where
from airtally.functions.predicates import all_of, all_not_null
from airtally.operators.dimensions import territory_regions
from airtally.operators.partitioning import estimate_task_count
from airtally.operators.ranking import find_threshold_crossings, top_per_group
from airtally.operators.scopes import Scope, StarScope
from airtally.operators.view import filter_series_facts, filter_reportable
from airtally.schemas import PLACE_COLUMNS
from airtally.star import Star

TOP_TERRITORIES = 15
CONCENTRATION_PERCENTS = {"territories_for_half": 50, "territories_for_90": 90}


def geography_rollup(scope: Scope) -> DataFrame:
    """Roll up yearly totals from municipality (`depth` 3) to grand total (0), with parent shares.

    A null name within a row's depth is an unknown place; below its depth it marks a subtotal.
    Parents are joined rather than windowed, since a parent may have any number of children.
    """
    base_keys = [scope.by, "year"]
    leaf_depth = len(PLACE_COLUMNS)
    leaves = scope.totals("year", *PLACE_COLUMNS).where(all_not_null("year"))
    subtotals = leaves.groupingSets(
        [[*base_keys, *PLACE_COLUMNS[:depth]] for depth in range(leaf_depth)],
        *base_keys,
        *PLACE_COLUMNS,
    ).agg(
        (leaf_depth - bit_count(grouping_id())).alias("depth"),
        F.sum("tonnes").alias("tonnes"),
    )
    rollup = subtotals.union(
        leaves.select(*base_keys, *PLACE_COLUMNS, lit(leaf_depth), "tonnes")
    )

    depth = col("child.depth")
    parent_key = {column: col(f"child.{column}") for column in base_keys} | {
        "depth": depth - 1
    }
    for level, column in enumerate(PLACE_COLUMNS, start=1):
        parent_key[column] = when(depth > level, col(f"child.{column}"))
    is_parent = all_of(
        key.eqNullSafe(col(f"parent.{name}")) for name, key in parent_key.items()
    )
    return (
        rollup.alias("child")
        .join(subtotals.alias("parent"), is_parent, "left")
        .select(
            *(
                f"child.{column}"
                for column in (*base_keys, "depth", *PLACE_COLUMNS, "tonnes")
            ),
            (col("child.tonnes") / col("parent.tonnes")).alias("parent_share"),
        )
    )


def top_territories_per_region(star: Star, top_n: int = TOP_TERRITORIES) -> DataFrame:
    """Return the top-emitting territories per section, year and region, counting each fact once."""
    keys = ["section", "year", "region"]
    territories = (
        filter_series_facts(star.facts)
        .groupBy("section", "year", "oktmo_code")
        .agg(exact_sum(col("value")).alias("exact_tonnes"))
        .join(territory_regions(star.locations), "oktmo_code")
        .where(all_not_null(*keys))
    )
    totals = territories.groupBy(*keys).agg(
        F.sum("exact_tonnes").cast("double").alias("total")
    )
    order_by = [desc("exact_tonnes"), "oktmo_code"]
    tonnes = col("exact_tonnes").cast("double")
    return (
        top_per_group(territories, keys, order_by, top_n, "territory_rank")
        .join(totals, keys)
        .select(
            *keys,
            "oktmo_code",
            "territory_rank",
            tonnes.alias("tonnes"),
            try_divide(tonnes, "total").alias("region_share"),
        )
    )


def region_totals_without_fanout(star: Star) -> DataFrame:
    """Compute totals per section and region, with and without the view's join fan-out.

    `tonnes` counts each fact once, and `reported_tonnes` is the view's total. Both sum the same
    rows in the same order, so `tonnes` never exceeds `reported_tonnes`.
    """
    is_primary = col("region").eqNullSafe(
        F.min("region").over(Window.partitionBy("oktmo_code"))
    )
    location_counts = (
        star.locations.where(all_not_null("oktmo_code"))
        .groupBy("oktmo_code", "region")
        .agg(count("*").alias("place_copies"))
        .withColumn("is_home", is_primary)
    )
    code_counts = star.indicators.groupBy("code").agg(count("*").alias("code_copies"))
    tonnes = col("tonnes")
    return (
        filter_reportable(star.facts)
        .groupBy("section", "code", "oktmo_code")
        .agg(F.sum("value").alias("tonnes"))
        .join(code_counts, "code", "left")
        .join(location_counts, "oktmo_code", "left")
        .fillna({"code_copies": 1, "place_copies": 1, "is_home": True})
        .groupBy("section", "region")
        .agg(
            sum_where(col("is_home"), tonnes).alias("tonnes"),
            F.sum(tonnes * col("code_copies") * col("place_copies")).alias(
                "reported_tonnes"
            ),
        )
    )


def unattributed_tonnes(star: Star) -> DataFrame:
    """Reconcile breakdowns with section totals: sum the tonnes missing each key, and those left."""
    in_region_detail = all_not_null("region", "indicator", "year")
    metric_filters = {
        "total_t": lit(True),
        "no_region_t": isnull("region"),
        "no_district_t": isnull("municipal_district"),
        "no_indicator_t": isnull("indicator"),
        "no_year_t": isnull("year"),
        "region_detail_t": in_region_detail,
        "district_detail_t": in_region_detail & isnotnull("municipal_district"),
    }
    # Only whether a year or a place is null matters, so the view collapses to a few groups.
    flagged_star = replace(
        star,
        facts=_replace_with_presence_flags(star.facts, "year"),
        locations=_replace_with_presence_flags(
            star.locations, "region", "municipal_district"
        ),
    )
    return (
        StarScope(flagged_star)
        .sums("year", "region", "municipal_district", "code", "indicator")
        .groupBy("section")
        .agg(
            *(
                sum_where(cond, col("tonnes")).alias(name)
                for name, cond in metric_filters.items()
            )
        )
    )


def find_shared_district_names(scope: Scope) -> DataFrame:
    """Find district names shared by several regions, with per-region and combined totals."""
    district_window = Window.partitionBy(scope.by, "municipal_district")
    return (
        scope.breakdown("municipal_district", "region")
        .select(
            scope.by,
            "municipal_district",
            "region",
            "tonnes",
            count("*").over(district_window).cast("int").alias("region_count"),
            F.sum("tonnes").over(district_window).alias("merged_tonnes"),
        )
        .where(col("region_count") > 1)
    )


def emission_concentration(facts: DataFrame) -> DataFrame:
    """Count the fewest territories that cover 50% and 90% of each substance's yearly emissions."""
    keys = ["section", "substance", "year"]
    # The aggregate has almost as many rows as the facts. Range partitioning bounds the rows per
    # task and keeps each group in few files, so later tasks count only a small histogram slice.
    territories = (
        filter_series_facts(facts)
        .repartitionByRange(estimate_task_count(facts), *keys, "oktmo_code")
        .groupBy(*keys, "oktmo_code")
        .agg(exact_sum(col("value")).alias("own"))
    )
    tonnes = col("own")
    is_first = col("rows_before") == 0
    crossing_filter, count_exprs = is_first, []
    for name, percent in CONCENTRATION_PERCENTS.items():
        threshold = col("group_sum") * percent
        shortfall = threshold - col("sum_before") * 100
        crosses_threshold = (shortfall > 0) & (col("sum_through") * 100 >= threshold)
        # Tied territories share one row; count only as many as are needed to reach the threshold.
        num_needed = call_function("div", shortfall - GRAM, tonnes * 100) + 1
        min_territories = F.min(
            when(crosses_threshold, col("rows_before") + num_needed)
        )
        count_exprs.append(coalesce(min_territories, lit(1)).alias(name))
        crossing_filter |= crosses_threshold
    return (
        find_threshold_crossings(
            territories, keys, "own", crossing_filter, descending=True
        )
        .groupBy(*keys)
        .agg(
            F.max("group_rows").alias("territory_count"),
            F.max("group_sum").cast("double").alias("tonnes"),
            F.max(tonnes).cast("double").alias("largest_tonnes"),
            *count_exprs,
        )
    )


def _replace_with_presence_flags(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({column: when(isnotnull(column), True) for column in columns})
