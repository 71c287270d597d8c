"""Incremental warehouse updates.

Each job is idempotent, rewrites only the affected year partitions, and publishes atomically.
A report summary in the same warehouse is updated in the same commit.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtally.functions.parsing import parse_year
from airtally.operators.census import Census
from airtally.operators.cleaning import clean_records
from airtally.operators.corrections import (
    upsert_filings,
    get_latest_filings,
    get_valid_filings,
    collect_distinct_years,
)
from airtally.operators.dimensions import build_fact_table
from airtally.plans.load import Release
from airtally.plans.summary import SUMMARY, store_summary, update_summary
from airtally.plans.validate import ValidationResult, validate_tables
from airtally.session import run_concurrently
from airtally.sources.scratch import materialize, release_materialized
from airtally.sources.star_store import (
    replace_fact_years,
    read_snapshot_star,
    write_dimension,
)
from airtally.sources.warehouse import Revision, Warehouse
from airtally.star import FACTS, INDICATORS, LOCATIONS, SUBSTANCES

LATE_ORDER = ("record_id",)


@dataclass(frozen=True)
class PublishResult:
    """The fact years changed by a batch of late filings, and the post-merge validation result."""

    years: list[int]
    validation: ValidationResult


def publish_late_returns(warehouse: Warehouse, late_df: DataFrame) -> PublishResult:
    """Merge a batch of late filings and refresh the stored summary, creating it if missing.

    The merged tables are validated. Missing keys are logged as warnings and do not fail the job.
    """
    changed_years = apply_late_records(warehouse, late_df)
    snapshot = warehouse.snapshot()
    star = read_snapshot_star(snapshot)
    if SUMMARY not in snapshot.tables:
        store_summary(star, warehouse)
    return PublishResult(changed_years, validate_tables(star.tables(), star.names))


def apply_late_records(warehouse: Warehouse, late_df: DataFrame) -> list[int]:
    """Atomically merge late filings into the facts and dimensions. Return the affected years."""
    with warehouse.revise() as revision:
        changed_years = upsert_facts(revision, late_df)
        extend_dimensions(revision, Census.take(late_df, LATE_ORDER))
        update_summary(revision, changed_years)
    return changed_years


def reload_recent_years(
    warehouse: Warehouse, release: Release, since: int | None
) -> list[int]:
    """Reload a release from year `since` on, adding new dimension rows. Return the years loaded."""
    raw_df, _ = release.read()
    recent_df = records_since(raw_df, since)
    with warehouse.revise() as revision:
        changed_years = replace_years(revision, recent_df)
        extend_dimensions(revision, Census.take(recent_df, release.order))
        update_summary(revision, changed_years)
    return changed_years


def upsert_facts(revision: Revision, late_df: DataFrame) -> list[int]:
    """Upsert the latest valid filing for each key into the fact table."""
    latest_df = materialize(get_latest_filings(get_valid_filings(late_df)), "winners")
    existing_df = revision.read(FACTS).where(
        col("year").isin(collect_distinct_years(latest_df))
    )
    changed_years = replace_fact_years(revision, upsert_filings(existing_df, latest_df))
    release_materialized(latest_df)
    return changed_years


def records_since(raw_df: DataFrame, since: int | None) -> DataFrame:
    """Return raw records from year `since` on, or all with a parsable year if `since` is None."""
    year = parse_year(col("year"))
    return raw_df.where(year.isNotNull() if since is None else year >= since)


def replace_years(revision: Revision, raw_df: DataFrame) -> list[int]:
    """Clean the raw records and overwrite the fact partition of each year in the result."""
    return replace_fact_years(revision, build_fact_table(clean_records(raw_df)))


def extend_dimensions(revision: Revision, census: Census) -> None:
    """Insert new indicator, substance and location rows. Existing rows are never updated."""
    indicators, substances, locations = map(
        revision.read, (INDICATORS, SUBSTANCES, LOCATIONS)
    )
    updated_dimensions = {
        INDICATORS: indicators.union(census.indicators().subtract(indicators)),
        SUBSTANCES: substances.union(
            census.substances().join(substances, "substance", "anti")
        ),
        LOCATIONS: locations.union(census.locations().subtract(locations)),
    }
    run_concurrently(
        revision.base.spark,
        lambda item: write_dimension(revision, *item),
        updated_dimensions.items(),
    )
