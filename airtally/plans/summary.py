"""The pre-aggregated report summary, which serves any selection without scanning the facts."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from airtally.functions.predicates import in_years
from airtally.operators.catalogs import code_catalog, substance_catalog
from airtally.operators.joins import join_lookup, materialize_if_large
from airtally.operators.renaming import Renaming
from airtally.operators.scopes import report_summary
from airtally.session import run_concurrently
from airtally.sources.scratch import release_materialized
from airtally.sources.star_store import DENORMALIZED_WRITE_OPTIONS, read_snapshot_star
from airtally.sources.warehouse import Revision, Warehouse
from airtally.star import Star

SUMMARY = "report_summary"
SUBSTANCE_LABELS = "substance_labels"
CODE_LABELS = "code_labels"


def store_summary(star: Star, target: Warehouse) -> DataFrame:
    """Publish the summary and label tables, replacing existing ones, and return the summary.

    If `target` also holds the star tables, subsequent loads and updates keep these tables in sync.
    """
    with target.revise() as revision:
        write_summary(revision, star)
    return target.read(SUMMARY)


def write_summary(revision: Revision, star: Star) -> None:
    """Write the summary, partitioned by year, and the label tables."""
    revision.write_by_year(
        SUMMARY, _cluster_summary(report_summary(star)), DENORMALIZED_WRITE_OPTIONS
    )
    write_labels(revision, star)


def write_labels(revision: Revision, star: Star) -> None:
    """Write the substance and code label tables."""
    tables = {
        SUBSTANCE_LABELS: substance_catalog(star),
        CODE_LABELS: code_catalog(star.indicators),
    }
    run_concurrently(
        revision.base.spark, lambda item: revision.write(*item), tables.items()
    )


def update_summary(revision: Revision, changed_years: Iterable[int]) -> None:
    """Incrementally refresh the summary, if it exists, from a revision's facts and dimensions.

    Years whose facts changed are re-aggregated. Years with facts that join to a new dimension row
    are also rewritten, but reuse the aggregates of unaffected districts.
    """
    if SUMMARY not in revision.tables:
        return
    star = read_snapshot_star(revision)
    previous_star = read_snapshot_star(revision.base)
    changed_year_set = set(changed_years)
    unchanged_star = replace(star, facts=star.facts.where(~in_years(changed_year_set)))
    renamed_years = _years_with_new_names(unchanged_star, previous_star)
    stale_years = changed_year_set | renamed_years
    facts_df = star.facts.where(in_years(stale_years))
    renaming = (
        Renaming.between(previous_star, unchanged_star) if renamed_years else None
    )
    if renaming and renaming.spares_the_rest():
        unaffected_df = renaming.kept_sums(revision.read(SUMMARY))
        facts_df = renaming.stale_facts(facts_df, in_years(changed_year_set))
        recomputed_df = renaming.stale_sums(
            report_summary(replace(star, facts=facts_df)), in_years(changed_year_set)
        )
        revision.replace_years(
            SUMMARY,
            _cluster_summary(recomputed_df),
            DENORMALIZED_WRITE_OPTIONS,
            years=stale_years,
        )
        revision.add_to_years(
            SUMMARY, unaffected_df, DENORMALIZED_WRITE_OPTIONS, renamed_years
        )
    else:
        recomputed_df = report_summary(replace(star, facts=facts_df))
        revision.replace_years(
            SUMMARY,
            _cluster_summary(recomputed_df),
            DENORMALIZED_WRITE_OPTIONS,
            years=stale_years,
        )
    if renaming:
        release_materialized(renaming.districts, renaming.territories)
    write_labels(revision, star)


def _years_with_new_names(star: Star, previous_star: Star) -> set[int | None]:
    facts_df, flag_cols = star.facts, []
    for dimension in ("indicators", "substances", "locations"):
        added_df = getattr(star, dimension).subtract(getattr(previous_star, dimension))
        join_key = added_df.columns[0]
        keys_df = added_df.select(join_key, lit(True).alias(dimension)).distinct()
        facts_df = join_lookup(facts_df, materialize_if_large(keys_df), [join_key])
        flag_cols.append(dimension)
    return {
        row.year
        for row in facts_df.where(coalesce(*flag_cols))
        .select("year")
        .distinct()
        .collect()
    }


def _cluster_summary(summary_df: DataFrame) -> DataFrame:
    """Sort within the existing year range partitions to avoid shuffling long string columns."""
    return summary_df.sortWithinPartitions(
        "year", "section", "region", "municipal_district"
    )
