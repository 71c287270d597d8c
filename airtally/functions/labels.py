"""Display labels and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_number,
    format_string,
    get,
    lit,
    size,
    substring_index,
    when,
)

# Report strings: the code/title separator, "no description" and "thousand tonnes".
TITLE_SEPARATOR = " - "
NO_DESCRIPTION = "(без расшифровки)"
KILOTONNE_SUFFIX = " тыс. тонн"

_MAX_ITEMS_SHOWN = 2


def substance_label_full(substance: Column, names: Column) -> Column:
    """Build a table label: the name if unique, 'code (a, b, c)' if several, the code if none."""
    return _format_substance_label(substance, names, array_join(names, ", "))


def substance_label_short(substance: Column, names: Column) -> Column:
    """Build a pick-list label: like the full label, but truncated to 'code (a, b...)'."""
    return _format_substance_label(substance, names, _join_truncated(names, ", "))


def code_label(code: Column, descriptions: Column) -> Column:
    """Build an indicator label: 'code - a', 'code - a; b' or 'code - a; b...'."""
    title = when(size(descriptions) > 0, _join_truncated(descriptions, "; "))
    return concat(code, lit(TITLE_SEPARATOR), title.otherwise(NO_DESCRIPTION))


def section_key(section: Column) -> Column:
    """Extract the section number from a section name, dropping any trailing title."""
    return substring_index(section, TITLE_SEPARATOR, 1)


def kilotonnes_text(amount: Column) -> Column:
    """Show thousands of tonnes like '1,234.5 тыс. тонн'."""
    return concat(format_number(amount, 1), lit(KILOTONNE_SUFFIX))


def signed_percent_text(change: Column) -> Column:
    """Format a change as a signed percentage, e.g. '+12.5%'."""
    return when(change.isNotNull(), format_string("%+.1f%%", change))


def _format_substance_label(
    substance: Column, names: Column, joined_names: Column
) -> Column:
    multi_name_label = concat(substance, lit(" ("), joined_names, lit(")"))
    return when(size(names) > 1, multi_name_label).otherwise(
        coalesce(get(names, 0), substance)
    )


def _join_truncated(items: Column, separator: str) -> Column:
    joined = array_join(F.slice(items, 1, _MAX_ITEMS_SHOWN), separator)
    return concat(joined, when(size(items) > _MAX_ITEMS_SHOWN, "...").otherwise(""))
