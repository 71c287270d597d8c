"""The star schema built by the load job and read by every report."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airtally.functions.predicates import all_of


class StarTableNames(NamedTuple):
    """The storage names of the fact table and its three dimension tables."""

    facts: str
    indicators: str
    substances: str
    locations: str


# Table names in a warehouse and in a flat source folder, respectively.
WAREHOUSE_NAMES = StarTableNames(
    "air_emissions", "indicator_codes", "substance_types", "location_codes"
)
SOURCE_NAMES = StarTableNames(
    "stored_emissions", "stored_indicators", "stored_substances", "stored_locations"
)
FACTS, INDICATORS, SUBSTANCES, LOCATIONS = WAREHOUSE_NAMES


@dataclass(frozen=True)
class Star:
    """The fact table and its three dimension tables.

    Dimension keys are not unique: a code may have several descriptions, a substance several names,
    and a territory several sets of place names.
    """

    facts: DataFrame
    indicators: DataFrame
    substances: DataFrame
    locations: DataFrame
    names: StarTableNames = WAREHOUSE_NAMES

    def tables(self) -> dict[str, DataFrame]:
        """Return the four tables keyed by name, with the fact table first."""
        return dict(
            zip(
                self.names,
                (self.facts, self.indicators, self.substances, self.locations),
            )
        )

    def with_facts_of(self, **filters: object) -> "Star":
        """Return a copy with the facts filtered to the given column values. Nulls never match."""
        predicate = all_of(
            col(column) == lit(value) for column, value in filters.items()
        )
        return replace(self, facts=self.facts.where(predicate))
