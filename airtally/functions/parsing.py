"""Parse numbers and delimited fields from the raw text of a return."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)

from airtally.functions.predicates import is_finite

# Spark's cast also accepts '12d', '0x1p3' and 'inf', so validate the format first.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal or scientific number, allowing padding. Return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & is_finite(number), number)


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number whose decimal separator may be a comma."""
    return parse_number(replace(text, lit(","), lit(".")))


def parse_year(text: Column) -> Column:
    """Parse a year such as '2020' or '2020.0', truncating any fraction. Return null if invalid."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def count_fields(line: Column, separator: str) -> Column:
    """Count a line's fields, ignoring separators in double quotes. Return 0 for a blank line."""
    non_separator_pattern = f'"[^"]*+"?|[^"{re.escape(separator)}]++'
    separator_count = length(regexp_replace(line, non_separator_pattern, ""))
    return when(trim(line) == "", 0).otherwise(separator_count + 1)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line with any number of fields into an array of unquoted strings."""
    escaped_separator = re.escape(separator)
    pattern = f'("(?:[^"]++|"")*+"|[^{escaped_separator}]*+){escaped_separator}'
    fields = regexp_extract_all(concat(line, lit(separator)), lit(pattern), 1)

    def unquote(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), unquoted).otherwise(field)

    return transform(fields, unquote)
