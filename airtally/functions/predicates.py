"""Column predicates shared across operators."""

import math
import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are no conditions."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return all_of(isnotnull(column) for column in columns)


def is_non_empty(column: str) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as non-empty."""
    return isnotnull(column) & (col(column) != "")


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def is_reportable(value: Column) -> Column:
    """Check that a measurement is finite and positive, as required for reporting."""
    return (value > 0) & (value < math.inf)


def in_years(years: Collection[int | None]) -> Column:
    """Check that `year` is in `years`, where None matches a null year. Never returns null."""
    year = col("year")
    matches_year = year.isNotNull() & year.isin([y for y in years if y is not None])
    return matches_year | year.isNull() if None in years else matches_year
