"""Incremental refresh of the report summary when dimension rows are added for unchanged facts.

A new indicator description or substance name only duplicates or relabels existing aggregates. A new
location row changes the aggregates for its district and for facts that previously had no location.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct

from airtally.functions.predicates import all_not_null
from airtally.operators.joins import fits_broadcast
from airtally.operators.view import with_labels
from airtally.sources.scratch import materialize
from airtally.star import Star

_DISTRICT = ("region", "municipal_district")
_LABEL_COLUMNS = ("indicator", "substance_display")


@dataclass(frozen=True)
class Renaming:
    """The `districts` to recompute between two star schema snapshots, and their `territories`."""

    before: Star
    after: Star
    districts: DataFrame
    territories: DataFrame

    @classmethod
    def between(cls, before: Star, after: Star) -> "Renaming":
        """Find and materialize the affected districts and territories.

        The dimensions in `after` must contain every row of those in `before`.
        """
        new_locations_df = after.locations.subtract(before.locations).where(
            all_not_null("oktmo_code")
        )
        null_cols = (lit(None).cast("string") for _ in _DISTRICT)
        null_district_df = new_locations_df.sparkSession.range(
            1, numPartitions=1
        ).select(*null_cols)
        districts_df = (
            new_locations_df.select(*_DISTRICT)
            .union(null_district_df)
            .distinct()
            .select(_district_join_key())
        )
        districts_df = materialize(districts_df, "districts")
        territories_df = (
            after.facts.select("oktmo_code")
            .distinct()
            .join(after.locations, "oktmo_code", "left")
            .select(_territory_join_key(), _district_join_key())
            .join(districts_df, "district", "semi")
            .select("territory")
            .distinct()
        )
        return cls(
            before, after, districts_df, materialize(territories_df, "territories")
        )

    def spares_the_rest(self) -> bool:
        """Check if the aggregates of unaffected districts can be reused without a shuffle.

        Duplicate indicator rows prevent reuse because their sums cannot be separated.
        """
        indicators_df = self.before.indicators
        return (
            all(map(fits_broadcast, (self.districts, self.territories)))
            and indicators_df.groupBy(*indicators_df.columns)
            .count()
            .where("count > 1")
            .isEmpty()
        )

    def stale_facts(self, facts_df: DataFrame, is_changed: Column) -> DataFrame:
        """Return facts that belong to the affected `territories` or match `is_changed`."""
        return _filter_by_keys_or_condition(
            facts_df, _territory_join_key(), self.territories, is_changed
        )

    def stale_sums(self, summary_df: DataFrame, is_changed: Column) -> DataFrame:
        """Return summary rows that belong to the affected `districts` or match `is_changed`."""
        return _filter_by_keys_or_condition(
            summary_df, _district_join_key(), self.districts, is_changed
        )

    def kept_sums(self, summary_df: DataFrame) -> DataFrame:
        """Return the previous summary's rows for unaffected districts, with current labels."""
        first_indicator_df = self.before.indicators.groupBy("code").agg(
            F.min("indicator").alias("first")
        )
        deduplicated_df = (
            summary_df.select("*", _district_join_key())
            .join(broadcast(self.districts), "district", "anti")
            .join(first_indicator_df, "code", "left")
            .where(col("indicator").eqNullSafe(col("first")))
        )
        return with_labels(
            deduplicated_df.drop(*_LABEL_COLUMNS), self.after, _LABEL_COLUMNS
        ).select(*summary_df.columns)


def _filter_by_keys_or_condition(
    df: DataFrame, key: Column, keys_df: DataFrame, condition: Column
) -> DataFrame:
    lookup_df = broadcast(keys_df.withColumn("is_listed", lit(True)))
    flagged_df = df.select("*", key).join(lookup_df, keys_df.columns, "left")
    return flagged_df.where(isnotnull("is_listed") | condition).select(*df.columns)


def _district_join_key() -> Column:
    """Build a null-safe join key. Null fields compare as equal inside a struct."""
    return struct(*_DISTRICT).alias("district")


def _territory_join_key() -> Column:
    return struct("oktmo_code").alias("territory")
