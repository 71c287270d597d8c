"""Scopes define a report's source of aggregates and the column that identifies each report.

Each report table is implemented once against this interface and can then run on the star schema or
a materialized summary, per section or per saved selection.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, when

from airtally.functions.measures import combine_tonnes
from airtally.functions.predicates import all_of, all_not_null
from airtally.operators.selection import (
    EVERYTHING,
    SHAPE_FLAGS,
    Selection,
    build_report_rows,
)
from airtally.operators.view import MEASURES, sum_measures, district_totals, view_totals
from airtally.sources.scratch import materialize
from airtally.star import Star

# The finest grain that any table within a report is filtered or grouped by.
SUMMARY_KEYS = (
    "year",
    "region",
    "municipal_district",
    "code",
    "indicator",
    "substance",
    "substance_display",
)
ROLL_UPS = (
    ("year", "code", "indicator", "substance", "substance_display"),
    ("region", "municipal_district", "year"),
    ("region", "municipal_district", "substance_display"),
)


class Scope(ABC):
    """A set of view rows, split into one report per value of the `by` column."""

    by: str

    @abstractmethod
    def sums(self, *keys: str) -> DataFrame:
        """Sum the view's `MEASURES` by report and `keys`, keeping groups with null keys."""

    @abstractmethod
    def per_selection(self, selections: DataFrame) -> "Scope":
        """Return a scope with one report per saved selection instead of one per section."""

    def totals(self, *keys: str) -> DataFrame:
        """Return `sums` with the exact total added as the decimal column `exact_tonnes`."""
        exact_tonnes = combine_tonnes(col("whole_tonnes"), col("grams"))
        return self.sums(*keys).withColumn("exact_tonnes", exact_tonnes)

    def breakdown(self, *keys: str) -> DataFrame:
        """Return `totals` without the null-key rows, which report tables exclude."""
        return self.totals(*keys).where(all_not_null(*keys))


@dataclass(frozen=True)
class StarScope(Scope):
    """One report per section, computed from the star schema with an optional selection filter."""

    star: Star
    selection: Selection = EVERYTHING
    by: str = "section"
    saved: DataFrame | None = None

    def sums(self, *keys: str) -> DataFrame:
        return view_totals(self.star, [self.by, *keys], self.selection, self.saved)

    def per_selection(self, selections: DataFrame) -> "StarScope":
        return replace(self, by="selection_id", saved=selections)


@dataclass(frozen=True)
class SummaryScope(Scope):
    """Reports computed from pre-aggregated data, such as `report_summary`, without a fact scan."""

    summary: DataFrame
    by: str = "section"

    def sums(self, *keys: str) -> DataFrame:
        return sum_measures(self.summary, [self.by, *keys])

    def per_selection(self, selections: DataFrame) -> "SummaryScope":
        return SummaryScope(build_report_rows(self.summary, selections), "selection_id")


@dataclass(frozen=True)
class CellScope(Scope):
    """Materialized aggregates per selection: `cells` at the `SUMMARY_KEYS` grain, and `roll_ups`.

    `cells` can have as many rows as the fact table and is only needed for detail tables. Every
    other table is computed from the smallest of the `ROLL_UPS` that contains its keys.
    """

    cells: DataFrame
    roll_ups: DataFrame
    by: str = "selection_id"

    @classmethod
    def store(cls, source: Scope, selections: DataFrame) -> "CellScope":
        """Materialize the cells in one source scan, then all roll-ups in one scan of the cells."""
        cells = source.per_selection(selections).sums(*SUMMARY_KEYS, *SHAPE_FLAGS)
        cells = materialize(cells, "cells", partition_by=["by_region", "with_codes"])
        report_keys = [cls.by, *SHAPE_FLAGS]
        roll_up_id = coalesce(
            *(
                when(all_of(grouping(key) == 0 for key in keys), index)
                for index, keys in enumerate(ROLL_UPS)
            )
        )
        grouped = cells.groupingSets(
            [[*report_keys, *keys] for keys in ROLL_UPS], *report_keys, *SUMMARY_KEYS
        )
        sums = grouped.agg(
            *(F.sum(name).alias(name) for name in MEASURES), roll_up_id.alias("roll_up")
        )
        return cls(cells, materialize(sums, "roll-ups", partition_by=["roll_up"]))

    def sums(self, *keys: str) -> DataFrame:
        required_keys = set(keys) - set(SHAPE_FLAGS)
        for index, roll_up_keys in enumerate(ROLL_UPS):
            if required_keys <= set(roll_up_keys):
                return sum_measures(
                    self.roll_ups.where(col("roll_up") == index), [self.by, *keys]
                )
        return sum_measures(self.cells, [self.by, *keys])

    def per_selection(self, selections: DataFrame) -> Scope:
        raise TypeError("Stored cells are split by selection already")

    def where(self, condition: Column) -> "CellScope":
        """Filter the scope to the selections whose `SHAPE_FLAGS` satisfy `condition`."""
        return replace(
            self,
            cells=self.cells.where(condition),
            roll_ups=self.roll_ups.where(condition),
        )


def report_summary(star: Star) -> DataFrame:
    """Aggregate the view by section and `SUMMARY_KEYS`, a grain that supports every report."""
    return district_totals(star).select("section", *SUMMARY_KEYS, *MEASURES)
