"""Selections define the filters and geographic level of a report."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    when,
)

from airtally.functions.predicates import all_of
from airtally.operators.joins import join_lookup
from airtally.schemas import SELECTION_SCHEMA

REGION = "region"
DISTRICT = "municipal_district"
LEVELS = (REGION, DISTRICT)

# Maps each list field of a selection to the column it filters.
LIST_FILTERS = {
    "years": "year",
    "regions": "region",
    "substances": "substance",
    "codes": "code",
}
FILTERED_COLUMNS = ("section", *LIST_FILTERS.values())

# Flags derived from a selection that control the report's structure rather than filter its rows.
SHAPE_FLAGS = ("by_region", "several_years", "with_codes")


@dataclass(frozen=True)
class Selection:
    """A set of report filters, combined with AND. Empty filters are ignored."""

    section: str | None = None
    years: Sequence[int] = ()
    level: str = REGION
    regions: Sequence[str] = ()
    substances: Sequence[str] = ()
    codes: Sequence[str] = ()

    def __post_init__(self):
        if self.level not in LEVELS:
            raise ValueError(f"level must be one of {LEVELS}, not {self.level!r}")
        for name in LIST_FILTERS:
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} must be a list of values, not one text")

    def fact_filter(self) -> Column:
        """Return the fact table predicate, which can be pushed down to the scan."""
        section = [self.section] if self.section else []
        return _build_isin_filter(
            section=section, year=self.years, substance=self.substances, code=self.codes
        )

    def place_filter(self) -> Column:
        """Return the location dimension predicate."""
        return _build_isin_filter(region=self.regions)

    def as_table(self, spark: SparkSession, selection_id: int = 0) -> DataFrame:
        """Convert this selection to a single-row DataFrame of saved selections."""
        values = asdict(self) | {
            name: list(getattr(self, name) or ()) for name in LIST_FILTERS
        }
        values["selection_id"] = selection_id
        return spark.range(1, numPartitions=1).select(
            *(
                lit(values[f.name]).cast(f.dataType).alias(f.name)
                for f in SELECTION_SCHEMA
            )
        )


EVERYTHING = Selection()


def apply_selection(view: DataFrame, selection: Selection) -> DataFrame:
    """Filter the view, or a summary of it, by one selection."""
    return view.where(selection.fact_filter() & selection.place_filter())


def lists_several_years() -> Column:
    """Return a predicate matching saved selections that list at least two distinct years."""
    distinct_years = array_size(array_distinct(array_compact("years")))
    return coalesce(distinct_years, lit(0)) > 1


def join_selections(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Apply all saved selections in one pass, returning each row once per matching selection.

    Adds `selection_id` and the `SHAPE_FLAGS`. The join key is the section, or an empty string for
    selections without one. Each row probes both keys, allowing a hash join instead of a cross join.
    """
    filters = selections.select(
        coalesce("section", lit("")).alias("section_filter"),
        "selection_id",
        (col("level") == REGION).alias("by_region"),
        lists_several_years().alias("several_years"),
        _is_filter_active("codes").alias("with_codes"),
        *LIST_FILTERS,
    )
    section_filter = explode(array(nullif("section", lit("")), lit("")))
    matches_filters = all_of(
        ~_is_filter_active(name) | array_contains(name, col(column))
        for name, column in LIST_FILTERS.items()
    )
    probe_df = df.withColumn("section_filter", section_filter)
    matched = join_lookup(probe_df, filters, ["section_filter"], "inner").where(
        matches_filters
    )
    return matched.drop("section_filter", *LIST_FILTERS)


def build_report_rows(df: DataFrame, selections: DataFrame) -> DataFrame:
    """Apply `join_selections` and set the district to null for region-level selections."""
    district = when(~col("by_region"), col(DISTRICT))
    matched = join_selections(df, selections)
    return matched.withColumn(DISTRICT, district) if DISTRICT in df.columns else matched


def _build_isin_filter(**filters: Sequence) -> Column:
    return all_of(
        col(column).isin(list(values)) for column, values in filters.items() if values
    )


def _is_filter_active(name: str) -> Column:
    return coalesce(array_size(name), lit(0)) > 0
