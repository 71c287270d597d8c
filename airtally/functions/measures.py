"""Arithmetic on tonnes.

Floating-point sums depend on row order, which is non-deterministic on a cluster. This is harmless
for display-only values, but can flip ties in values that are ranked, rounded or compared. Those
are summed exactly, with each input rounded to the nearest gram (six decimal places).
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, when

GRAM = Decimal("0.000001")
GRAMS_PER_TONNE = 1e6
TONNES_PER_KILOTONNE = 1000
# Doubles at or above this magnitude have no fractional part.
_MIN_INTEGRAL_DOUBLE = 2.0**53

# Report labels for increasing, decreasing and unchanged trends.
GROWTH = "Рост"
DECLINE = "Спад"
UNCHANGED = "Без изменений"


def split_tonnes(value: Column) -> tuple[Column, Column]:
    """Split a finite value into whole tonnes (double) and remaining grams (long).

    Summing both parts takes less than half the time of one decimal sum, and neither can overflow.
    The sum of whole tonnes is exact up to 9e15, and accurate to 16 digits beyond that.
    """
    whole_tonnes = when(
        F.abs(value) < _MIN_INTEGRAL_DOUBLE, value.cast("long").cast("double")
    ).otherwise(value)
    grams = (value - whole_tonnes) * GRAMS_PER_TONNE
    return whole_tonnes, (grams + signum(value) * 0.5).cast("long")


def combine_tonnes(whole_tonnes: Column, grams: Column) -> Column:
    """Combine the summed parts from `split_tonnes` into decimal tonnes (must be under 1e30)."""
    decimal_type = "decimal(30,0)"
    # Casting via long is several times faster than casting directly to decimal.
    tonnes = when(
        F.abs(whole_tonnes) < _MIN_INTEGRAL_DOUBLE,
        whole_tonnes.cast("long").cast(decimal_type),
    )
    return (
        tonnes.otherwise(whole_tonnes.cast(decimal_type))
        + grams.cast("decimal(19,0)") * GRAM
    )


def exact_sum(value: Column) -> Column:
    """Sum finite doubles into a decimal that does not depend on row order."""
    whole_tonnes, grams = split_tonnes(value)
    return combine_tonnes(F.sum(whole_tonnes), F.sum(grams))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(when(condition, value).otherwise(0))


def round_scaled(amount: Column, digits: int) -> Column:
    """Round as NumPy does: scale the double, round half to even, then scale back.

    Published figures follow this rule: 1.015 gives 1.01, whereas `round` and `bround` give 1.02.
    Adding 0.0 converts negative zero to positive zero.
    """
    scale = 10**digits
    return rint(amount.cast("double") * scale) / scale + 0.0


def to_kilotonnes(tonnes: Column) -> Column:
    """Convert tonnes to kilotonnes."""
    return tonnes.cast("double") / TONNES_PER_KILOTONNE


def percent_change(
    current: Column, previous: Column, without_base: float | None = 0.0
) -> Column:
    """Return the percentage change from `previous` if it is positive, else `without_base`."""
    current = current.cast("double")
    previous = previous.cast("double")
    return when(previous > 0, (current - previous) / previous * 100).otherwise(
        without_base
    )


def trend_label(change: Column) -> Column:
    """Map the sign of a change to its trend label."""
    return when(change > 0, GROWTH).when(change < 0, DECLINE).otherwise(UNCHANGED)
