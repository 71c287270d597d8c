"""Unit matching and conversion for audits and estimates. Loads ignore a record's unit."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

# Lowercase aliases for the two supported units.
TONNE_UNITS = ("т", "тонн", "t")
KILOGRAM_UNITS = ("кг", "kg")
KILOGRAMS_PER_TONNE = 1000


def has_unit(*units: str) -> Column:
    """Check that the `unit` column, trimmed and lowercased, is one of `units`."""
    return lower(trim(coalesce("unit", lit("")))).isin(*units)


def value_in_tonnes() -> Column:
    """Return the numeric `value` column in tonnes, converting from kilograms where needed."""
    return col("value") / when(
        has_unit(*KILOGRAM_UNITS), KILOGRAMS_PER_TONNE
    ).otherwise(1)
