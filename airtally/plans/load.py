"""Full load: read and clean a release, then overwrite and validate the four star schema tables."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from airtally.operators.census import Census
from airtally.operators.cleaning import BAD_VALUE, clean_records, rejected_records
from airtally.operators.dimensions import build_fact_table
from airtally.operators.headers import distinct_headers
from airtally.plans.summary import SUMMARY, write_summary
from airtally.plans.validate import ValidationResult, validate_folder
from airtally.schemas import RELEASE_SCHEMA
from airtally.session import run_concurrently
from airtally.sources import star_store
from airtally.sources.exports import (
    FILE_ORDER,
    STANDARD_FORMAT,
    ExportFormat,
    open_exports,
)
from airtally.sources.warehouse import Warehouse
from airtally.star import FACTS, INDICATORS, LOCATIONS, SUBSTANCES, WAREHOUSE_NAMES

log = logging.getLogger(__name__)

Result = TypeVar("Result")

READ_RETRIES = 2
RETRY_DELAY_SECONDS = 30
COMPLETED = "COMPLETED"


class UnparseableValueError(ValueError):
    """Raised when a strict load finds a complete record with a non-numeric value."""


@dataclass(frozen=True)
class Release:
    """A source of raw records, defined by its path, reader function and ordering columns.

    `read` returns the records and their file headers (None if the source is not text files).
    """

    path: str
    read: Callable[[], tuple[DataFrame, DataFrame | None]]
    order: Sequence[str]

    @classmethod
    def from_exports(
        cls,
        spark: SparkSession,
        path: str,
        export_format: ExportFormat = STANDARD_FORMAT,
    ) -> "Release":
        """Create a release from delimited export files, ordered by file path and line."""
        return cls(path, lambda: open_exports(spark, path, export_format), FILE_ORDER)

    @classmethod
    def from_parquet(cls, spark: SparkSession, path: str) -> "Release":
        """Create a release from already parsed Parquet records, ordered by `record_no`."""
        reader = spark.read.schema(RELEASE_SCHEMA)
        return cls(path, lambda: (reader.parquet(path), None), ("record_no",))


@dataclass(frozen=True)
class LoadSummary:
    """The results of a completed load.

    `headers` holds the `distinct_headers` of the input files, and `outcomes` counts the input
    records by cleaning outcome.
    """

    finished_at: datetime
    input_path: str
    target_path: str
    headers: list[dict]
    outcomes: Counter[str]
    years: list[int]
    row_counts: dict[str, int]
    validation: ValidationResult | None
    status: str = COMPLETED

    @property
    def total_records(self) -> int:
        """The total row count across all four tables."""
        return sum(self.row_counts.values())

    def as_dict(self) -> dict:
        """Return the summary as a JSON-serializable dict."""
        return {
            "finished_at": self.finished_at.isoformat(),
            "input_path": self.input_path,
            "target_path": self.target_path,
            "headers": self.headers,
            "outcomes": dict(self.outcomes),
            "years": self.years,
            "row_counts": self.row_counts,
            "total_records": self.total_records,
            "validation": self.validation.as_dict() if self.validation else {},
            "status": self.status,
        }


def load_exports(
    spark: SparkSession, input_path: str, target_path: str, *, validate: bool = True
) -> LoadSummary:
    """Load export files from `input_path` into the warehouse at `target_path` in strict mode."""
    release = Release.from_exports(spark, input_path)
    return load_release(release, Warehouse(spark, target_path), validate=validate)


def load_release(
    release: Release,
    warehouse: Warehouse,
    *,
    strict: bool = True,
    validate: bool = True,
    retries: int = READ_RETRIES,
    retry_delay: float = RETRY_DELAY_SECONDS,
    on_written: Callable[[str], None] = lambda table: None,
) -> LoadSummary:
    """Overwrite the warehouse's star schema tables with the data from a release.

    The four tables are published atomically, so an interrupted load leaves no partial changes and
    is safe to rerun. Opening the input and its first scan are retried up to `retries` times; writes
    are not. If `strict`, an unparseable value raises before any table is written; otherwise the
    record is dropped. `on_written` is called with each table's name once it is written.
    """
    raw, headers = _read_with_retries(release.read, retries, retry_delay)
    # Safe to collect: there is at most one header per file, and the driver already lists the files.
    unique_headers = (
        []
        if headers is None
        else [row.asDict() for row in distinct_headers(headers).collect()]
    )
    if len(unique_headers) > 1:
        log.warning(
            "The files have %d different headers; fields are taken by position",
            len(unique_headers),
        )
    collect_census = partial(
        _read_with_retries,
        partial(_collect_validated_census, raw, release, strict),
        retries,
        retry_delay,
    )
    outcomes = _replace_tables(raw, collect_census, warehouse, strict, on_written)

    names = WAREHOUSE_NAMES
    validation = (
        validate_folder(warehouse.spark, str(warehouse.root)) if validate else None
    )
    if validation:
        counts = [validation.tables[name]["row_count"] for name in names]
    else:
        counts = run_concurrently(
            warehouse.spark, lambda name: warehouse.read(name).count(), names
        )
    summary = LoadSummary(
        finished_at=datetime.now(timezone.utc),
        input_path=release.path,
        target_path=str(warehouse.root),
        headers=unique_headers,
        outcomes=outcomes,
        years=warehouse.snapshot().years(FACTS),
        row_counts=dict(zip(names, counts)),
        validation=validation,
    )
    log.info("Stored %d rows: %s", summary.total_records, summary.row_counts)
    return summary


def build_load_report(summary: LoadSummary) -> DataFrame:
    """Return one row per table of a validated load, with the run's total row count and status."""
    if summary.validation is None:
        raise ValueError("Only a validated load has a run report")
    return summary.validation.profile.select(
        "table_name",
        "row_count",
        "column_names",
        "missing_keys",
        "tonnes",
        lit(summary.total_records).cast("long").alias("total_records"),
        lit(summary.status).alias("status"),
    )


def _read_with_retries(
    read: Callable[[], Result], retries: int, delay: float
) -> Result:
    for _ in range(retries):
        try:
            return read()
        except (OSError, Py4JJavaError, PySparkException) as error:
            log.warning("Reading failed; retrying in %s s: %s", delay, error)
            time.sleep(delay)
    return read()


def _replace_tables(
    raw: DataFrame,
    collect_census: Callable[[], tuple[Census, Counter[str]]],
    warehouse: Warehouse,
    strict: bool,
    on_written: Callable[[str], None],
) -> Counter[str]:
    """Overwrite dimensions and facts using two input scans, without caching input-sized data."""
    with warehouse.revise() as revision:
        facts = build_fact_table(clean_records(raw))
        scans = [collect_census, partial(star_store.write_facts, revision, facts)]
        if strict:
            (census, outcomes), _ = [scan() for scan in scans]
        else:
            # Invalid values cannot abort a non-strict load, so both scans can run concurrently.
            (census, outcomes), _ = run_concurrently(
                warehouse.spark, lambda scan: scan(), scans
            )
        on_written(FACTS)

        dimensions = {
            INDICATORS: census.indicators(),
            SUBSTANCES: census.substances(),
            LOCATIONS: census.locations(),
        }

        def write_dimension(name: str) -> None:
            star_store.write_dimension(revision, name, dimensions[name])
            on_written(name)

        run_concurrently(warehouse.spark, write_dimension, dimensions)
        if SUMMARY in revision.tables:
            write_summary(revision, star_store.read_snapshot_star(revision))
    return outcomes


def _collect_validated_census(
    raw: DataFrame, release: Release, strict: bool
) -> tuple[Census, Counter[str]]:
    census = Census.take(raw, release.order)
    outcomes = census.outcomes()
    log.info(
        "Read %d records from %s: %s", outcomes.total(), release.path, dict(outcomes)
    )
    if strict and outcomes[BAD_VALUE]:
        example = rejected_records(raw).where(col("reason") == BAD_VALUE).first()
        raise UnparseableValueError(
            f"{outcomes[BAD_VALUE]} unparseable value(s) in {release.path}, like {example.value!r}"
        )
    return census, outcomes
