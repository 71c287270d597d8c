"""The materialized report view and its label tables, reused between loads."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from airtally.functions.labels import code_label
from airtally.operators.catalogs import build_label_lookup
from airtally.operators.view import enriched_view, with_measures
from airtally.plans.summary import CODE_LABELS, SUBSTANCE_LABELS, SUMMARY, write_labels
from airtally.sources.star_store import open_star, write_denormalized_facts
from airtally.sources.warehouse import Snapshot, Warehouse

VIEW = "enriched_view"
MAX_AGE_SECONDS = 3600

# Co-locate rows for the same year and territory so each file stores the territory's names once.
# The remaining range keys split skewed territories that are too large for one task.
_FILE_RANGES = ("year", "oktmo_code", "section", "code", "substance", "value")


@dataclass(frozen=True)
class StoredView:
    """The view and its two label tables, built from the star tables in `source`, cached in `store`.

    A new load is not visible until `refresh` is called or `max_age` seconds have passed since the
    cached tables were published. Reading `store` directly never triggers a refresh.
    """

    source: str
    store: Warehouse
    max_age: float = MAX_AGE_SECONDS
    clock: Callable[[], float] = time.time

    def read(self, name: str = VIEW) -> DataFrame:
        """Read a cached table, refreshing all three first if they are missing or expired."""
        snapshot = self.store.snapshot()
        built_at = snapshot.notes.get("view_built_at")
        if built_at is None or self.clock() - built_at > self.max_age:
            snapshot = self.refresh()
        return snapshot.read(name)

    def refresh(self) -> Snapshot:
        """Rebuild all three tables from one star schema version and publish them atomically."""
        star = open_star(self.store.spark, self.source)
        with self.store.revise() as revision:
            write_denormalized_facts(
                revision, enriched_view(star, ranges=_FILE_RANGES), VIEW
            )
            write_labels(revision, star)
            revision.notes["view_built_at"] = self.clock()
        return self.store.snapshot()


def read_stored_rows(stored: Snapshot) -> DataFrame:
    """Read report input rows with their measures from the summary, falling back to the view."""
    return (
        stored.read(SUMMARY)
        if SUMMARY in stored.tables
        else with_measures(stored.read(VIEW))
    )


def read_stored_label_lookup(stored: Snapshot) -> DataFrame:
    """Rebuild the source star schema's `label_lookup` from a stored view or summary."""
    substances_df, codes_df = (
        read_stored_rows(stored)
        .select(key)
        .distinct()
        .join(stored.read(label_table), key, "left")
        for key, label_table in (("substance", SUBSTANCE_LABELS), ("code", CODE_LABELS))
    )
    if stored.read(CODE_LABELS).isEmpty():
        codes_df = codes_df.limit(0)
    fallback_label = code_label(col("code"), array().cast("array<string>"))
    return build_label_lookup(
        substances_df, codes_df.withColumn("label", coalesce("label", fallback_label))
    )
