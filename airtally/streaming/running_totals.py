"""A table of running totals, updated exactly once per micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunningTotals:
    """Running sums grouped by `keys`, stored in table `name` of the `target` warehouse."""

    target: Warehouse
    name: str
    keys: Sequence[str]

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit the updated totals together with the batch ID, so that replays are idempotent."""
        last_batch_key = f"{self.name}_last_batch"
        if batch_id <= self.target.snapshot().notes.get(last_batch_key, -1):
            # A stateful stream commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.target.revise() as revision:
            combined_df = revision.read(self.name).unionByName(batch_df)
            revision.write(self.name, sum_by(combined_df, self.keys))
            revision.notes[last_batch_key] = batch_id


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all remaining columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in keys)
    )
