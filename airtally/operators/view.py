"""The report view: reportable facts with their descriptions, location names and substance labels.

Dimension joins fan out: a fact appears with its full value once per combination of matching
indicator and location rows, which is how the published figures are defined. Use
`dimensions.without_fanout` for a star schema whose view contains each fact once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    get,
    isnotnull,
    lit,
    sort_array,
)

from airtally.functions.labels import substance_label_full
from airtally.functions.measures import split_tonnes
from airtally.functions.predicates import is_non_empty, is_reportable, all_not_null
from airtally.operators.joins import fits_broadcast, join_lookup, materialize_if_large
from airtally.operators.partitioning import estimate_task_count
from airtally.operators.selection import (
    EVERYTHING,
    FILTERED_COLUMNS,
    Selection,
    build_report_rows,
)
from airtally.schemas import FACT_COLUMNS, PLACE_COLUMNS
from airtally.star import Star

# Additive measures that can be rolled up to any coarser grain: the view row count, the
# double-precision sum and the two parts of the exact sum. Spark prunes those a query does not use.
MEASURES = ("row_count", "tonnes", "whole_tonnes", "grams")

_KEY_BY_LABEL_COLUMN = {"indicator": "code", "substance_display": "substance"}
_DISTRICT_GRAIN = (
    "year",
    "region",
    "municipal_district",
    "section",
    "code",
    "substance",
)


def filter_reportable(facts: DataFrame) -> DataFrame:
    """Filter to reportable facts. Zero and negative values are stored but never reported."""
    return facts.where(is_reportable(col("value")))


def filter_series_facts(facts: DataFrame) -> DataFrame:
    """Filter to reportable facts with a non-null territory and year, as time series require."""
    return filter_reportable(facts).where(all_not_null("oktmo_code", "year"))


def substance_name_lists(substances: DataFrame) -> DataFrame:
    """Collect the sorted, distinct, non-empty `names` of each substance that has any."""
    named = substances.where(is_non_empty("source_type"))
    return named.groupBy("substance").agg(
        sort_array(collect_set("source_type")).alias("names")
    )


def join_dimensions(
    star: Star, selection: Selection = EVERYTHING, ranges: Sequence[str] = ()
) -> DataFrame:
    """Join facts to locations and indicators, giving the view without its two substance labels."""
    df = filter_reportable(star.facts).where(selection.fact_filter())
    locations = _filter_locations(star, selection)
    if fits_broadcast(locations):
        df = _repartition_by_range(df, star, ranges)
        df = join_lookup(df, locations, ["oktmo_code"], _location_join_type(selection))
    else:
        df = join_lookup(df, locations, ["oktmo_code"], _location_join_type(selection))
        df = _repartition_by_range(df, star, ranges)
    df = join_lookup(df, star.indicators, ["code"])
    return df.select(*FACT_COLUMNS, "indicator", *PLACE_COLUMNS)


def enriched_view(
    star: Star, selection: Selection = EVERYTHING, ranges: Sequence[str] = ()
) -> DataFrame:
    """Build the row-level view with all twelve columns.

    If `ranges` lists fact columns, the result is range-partitioned by them. Facts are repartitioned
    before the broadcast joins, so the text columns of broadcast dimensions are never shuffled.
    """
    df = join_dimensions(star, selection, ranges)
    with_names = join_lookup(df, substance_name_lists(star.substances), ["substance"])
    first_name = coalesce(get("names", 0), "substance")
    return with_names.select(
        *df.columns, first_name.alias("substance_name"), _substance_display()
    )


def with_measures(df: DataFrame) -> DataFrame:
    """Add the `MEASURES` columns to unaggregated facts or view rows."""
    value = col("value")
    return df.withColumns(dict(zip(MEASURES, (lit(1), value, *split_tonnes(value)))))


def sum_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the `MEASURES` by `keys`, keeping groups with null keys."""
    return df.groupBy(*keys).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURES)
    )


def view_totals(
    star: Star,
    keys: Sequence[str],
    selection: Selection = EVERYTHING,
    saved_selections: DataFrame | None = None,
) -> DataFrame:
    """Aggregate the view's `MEASURES` by `keys` without building the view.

    If given, `saved_selections` are applied before the shuffle, and `keys` may include the columns
    added by `build_report_rows`. Descriptions and labels are long, so rows are shuffled by the
    corresponding codes and the text is joined afterwards.
    """
    group_keys = list(dict.fromkeys(_KEY_BY_LABEL_COLUMN.get(key, key) for key in keys))
    columns = (
        group_keys if saved_selections is None else [*group_keys, *FILTERED_COLUMNS]
    )
    df = _weighted_facts(
        star, columns, selection, count_descriptions="indicator" not in keys
    )
    totals = sum_measures(
        df if saved_selections is None else build_report_rows(df, saved_selections),
        group_keys,
    )
    totals = with_labels(totals, star, keys)
    # Re-aggregate to merge codes that share a label, unless the code is also a grouping key.
    return (
        totals.select(*keys, *MEASURES)
        if set(group_keys) <= set(keys)
        else sum_measures(totals, keys)
    )


def district_totals(star: Star) -> DataFrame:
    """Compute `view_totals` by year, district, section, code and substance, including labels.

    There are almost as many groups as facts, so map-side aggregation would only widen the shuffled
    rows. Raw values are range-partitioned instead, starting with year and district. The result can
    be written by year without another shuffle, and a skewed district can span several partitions.
    """
    locations = materialize_if_large(
        _count_dimension_rows(
            _filter_locations(star, EVERYTHING), "oktmo_code", _DISTRICT_GRAIN
        )
    )
    df = (
        filter_reportable(star.facts)
        .join(locations, "oktmo_code", "left")
        .select(*_DISTRICT_GRAIN, "copies", "value")
        .repartitionByRange(estimate_task_count(star.facts), *_DISTRICT_GRAIN)
    )
    totals = sum_measures(_apply_fanout_weights(with_measures(df)), _DISTRICT_GRAIN)
    return with_labels(totals, star, list(_KEY_BY_LABEL_COLUMN))


def with_labels(totals: DataFrame, star: Star, keys: Sequence[str]) -> DataFrame:
    """Join the descriptions and labels requested in `keys` to totals by code and substance."""
    if "indicator" in keys:
        totals = totals.join(star.indicators, "code", "left")
    if "substance_display" in keys:
        totals = totals.join(substance_name_lists(star.substances), "substance", "left")
        totals = totals.select("*", _substance_display())
    return totals


def _weighted_facts(
    star: Star, columns: Sequence[str], selection: Selection, count_descriptions: bool
) -> DataFrame:
    """Return the view's `columns` and `MEASURES`, weighting facts instead of duplicating them."""
    locations = _count_dimension_rows(
        _filter_locations(star, selection), "oktmo_code", columns
    )
    if not selection.regions and set(PLACE_COLUMNS).isdisjoint(columns):
        # Without location columns, only territories with multiple dimension rows affect the sums.
        locations = locations.where(col("copies") > 1)
    weights = {
        "oktmo_code": (materialize_if_large(locations), _location_join_type(selection))
    }
    if count_descriptions:
        weights["code"] = (
            _count_dimension_rows(star.indicators, "code", columns),
            "left",
        )

    df = with_measures(filter_reportable(star.facts).where(selection.fact_filter()))
    shuffle_join_keys = [
        key for key, (lookup, _) in weights.items() if not fits_broadcast(lookup)
    ]
    for key, (lookup, join_type) in weights.items():
        if key not in shuffle_join_keys:
            df = _apply_fanout_weights(df.join(broadcast(lookup), key, join_type))
    for index, key in enumerate(shuffle_join_keys):
        # Pre-aggregate before a shuffle join to avoid skew from territories with many facts.
        required_columns = {*columns, *shuffle_join_keys[index:]}
        lookup, join_type = weights[key]
        df = sum_measures(
            df, [column for column in df.columns if column in required_columns]
        )
        df = _apply_fanout_weights(df.join(lookup, key, join_type))
    return df


def _count_dimension_rows(
    dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Count a dimension's rows, grouped by its join key and any of `columns` it contains."""
    group_keys = [
        column for column in dimension.columns if column == key or column in columns
    ]
    return dimension.groupBy(*group_keys).agg(count("*").alias("copies"))


def _apply_fanout_weights(df: DataFrame) -> DataFrame:
    weight = coalesce("copies", lit(1))
    return df.withColumns({name: col(name) * weight for name in MEASURES}).drop(
        "copies"
    )


def _repartition_by_range(
    df: DataFrame, star: Star, ranges: Sequence[str]
) -> DataFrame:
    return (
        df.repartitionByRange(estimate_task_count(star.facts), *ranges)
        if ranges
        else df
    )


def _filter_locations(star: Star, selection: Selection) -> DataFrame:
    return star.locations.where(isnotnull("oktmo_code") & selection.place_filter())


def _location_join_type(selection: Selection) -> str:
    return "inner" if selection.regions else "left"


def _substance_display() -> Column:
    return substance_label_full(col("substance"), col("names")).alias(
        "substance_display"
    )
