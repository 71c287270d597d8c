"""Single-pass aggregation of raw records into all three dimensions and per-outcome counts."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, when

from airtally.operators import dimensions
from airtally.operators.cleaning import CLEAN, classify_records, has_outcome
from airtally.schemas import INDICATOR_COLUMNS, LOCATION_COLUMNS, SUBSTANCE_COLUMNS
from airtally.sources.scratch import materialize


@dataclass(frozen=True)
class Census:
    """Distinct dimension values in a set of records. `subject` names each row's dimension key."""

    rows: DataFrame
    order: Sequence[str]

    @classmethod
    def take(cls, raw: DataFrame, order_by: Sequence[str]) -> "Census":
        """Scan the records once and materialize the result. `order_by` defines the record order."""
        *prefix_cols, seq_col = order_by
        column_sets = [
            INDICATOR_COLUMNS,
            (*SUBSTANCE_COLUMNS, *prefix_cols),
            LOCATION_COLUMNS,
        ]
        dim_key = coalesce(*(when(grouping(key) == 0, key) for key, *_ in column_sets))
        counts = (
            classify_records(raw)
            .groupingSets(
                [["outcome", *columns] for columns in column_sets],
                "outcome",
                *(column for columns in column_sets for column in columns),
            )
            .agg(
                dim_key.alias("subject"),
                count("*").alias("records"),
                F.min(seq_col).alias(seq_col),
            )
        )
        return cls(materialize(counts, "census"), order_by)

    def outcomes(self) -> Counter[str]:
        """Return the record count for each outcome."""
        totals = self._about("code").groupBy("outcome").agg(F.sum("records"))
        return Counter(dict(totals.collect()))

    def indicators(self) -> DataFrame:
        """Return the indicator dimension of the clean records."""
        return self._about("code").where(has_outcome(CLEAN)).select(*INDICATOR_COLUMNS)

    def substances(self) -> DataFrame:
        """Return the substance dimension of the clean records."""
        variants = self._about("substance").where(has_outcome(CLEAN))
        return dimensions.build_substance_dimension(variants, self.order)

    def locations(self) -> DataFrame:
        """Return the location dimension of the clean records."""
        return (
            self._about("oktmo_code")
            .where(has_outcome(CLEAN))
            .select(*LOCATION_COLUMNS)
        )

    def _about(self, key: str) -> DataFrame:
        return self.rows.where(col("subject") == key)
