"""Builders for the star schema's fact and dimension tables, derived from clean records."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, min_by, struct

from airtally.schemas import (
    FACT_SCHEMA,
    INDICATOR_SCHEMA,
    LOCATION_SCHEMA,
    SUBSTANCE_COLUMNS,
)
from airtally.star import Star


def build_fact_table(clean: DataFrame) -> DataFrame:
    """Select the measurement and its keys from every record, keeping duplicates."""
    return clean.to(FACT_SCHEMA)


def build_indicator_dimension(clean: DataFrame) -> DataFrame:
    """Return the distinct pairs of code and description."""
    return clean.to(INDICATOR_SCHEMA).distinct()


def build_location_dimension(clean: DataFrame) -> DataFrame:
    """Return the distinct combinations of territory code and place names."""
    return clean.to(LOCATION_SCHEMA).distinct()


def build_substance_dimension(clean: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each substance with the name from its first record by `order_by`, even if null.

    The last column of `order_by` must be numeric. Pre-aggregating it uses a hash aggregate, whereas
    aggregating a string directly would make Spark sort all the records.
    """
    *prefix_cols, seq_col = order_by
    variants = clean.groupBy(*SUBSTANCE_COLUMNS, *prefix_cols).agg(
        F.min(seq_col).alias(seq_col)
    )
    first_name = min_by("source_type", struct(*order_by))
    return variants.groupBy("substance").agg(first_name.alias("source_type"))


def territory_regions(locations: DataFrame) -> DataFrame:
    """Map each territory to the lexicographically smallest region in its location rows."""
    valid_locations = locations.where(isnotnull("oktmo_code") & isnotnull("region"))
    return valid_locations.groupBy("oktmo_code").agg(F.min("region").alias("region"))


def without_fanout(star: Star) -> Star:
    """Deduplicate indicators and locations by key, so that reports count each fact once.

    Keeps the lexicographically first row, nulls last. Locations are compared from the region down.
    """
    indicators = star.indicators.groupBy("code").agg(
        F.min("indicator").alias("indicator")
    )
    _, *place_cols = LOCATION_SCHEMA.names
    sort_key = struct(
        *(field for name in place_cols[::-1] for field in (isnull(name), name))
    )
    locations = (
        star.locations.groupBy("oktmo_code")
        .agg(F.min(sort_key).alias("place"))
        .select("oktmo_code", *(f"place.{name}" for name in place_cols))
    )
    return replace(star, indicators=indicators, locations=locations)
