"""Late-arriving and corrected filings. Each replaces all facts for one measurement key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, struct, when

from airtally.functions.measures import sum_where
from airtally.functions.predicates import is_reportable, all_not_null
from airtally.operators.cleaning import clean_records
from airtally.operators.joins import join_lookup
from airtally.schemas import FACT_COLUMNS, MEASUREMENT_KEY

# Corrected facts keep their filing metadata so that an older filing can never overwrite them.
FILING_COLUMNS = (*FACT_COLUMNS, "record_id", "filed_at")


def get_valid_filings(late_records: DataFrame) -> DataFrame:
    """Return the clean late records with a complete measurement key. Supports streaming input."""
    return (
        clean_records(late_records)
        .where(all_not_null("oktmo_code", "year"))
        .select(*FILING_COLUMNS)
    )


def get_latest_filings(filings: DataFrame) -> DataFrame:
    """Return the latest filing per key by `filed_at` (null is earliest), then greatest `record_id`.

    The maximum is unaffected by order and duplicates, so results can be merged incrementally.
    """
    latest = F.max(struct("filed_at", "record_id", "value")).alias("latest")
    latest_filings = filings.groupBy(*MEASUREMENT_KEY).agg(latest)
    return latest_filings.select(*MEASUREMENT_KEY, "latest.*").select(*FILING_COLUMNS)


def collect_distinct_years(df: DataFrame) -> list[int]:
    """Collect the sorted, distinct, non-null years, for filters that prune a scan by year."""
    return sorted(row.year for row in df.select("year").dropna().distinct().collect())


def upsert_filings(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the filings in `updates`, replacing all facts with the same measurement key.

    Conflicts with previously applied corrections are resolved by `get_latest_filings`. If the
    updates are small enough to broadcast, the facts are not shuffled.
    """
    keys = updates.select(*MEASUREMENT_KEY)
    if "record_id" in facts.columns:
        prior_filings = join_lookup(
            facts.where(all_not_null("record_id")), keys, MEASUREMENT_KEY, "semi"
        )
        updates = get_latest_filings(updates.unionByName(prior_filings))
    unchanged_facts = join_lookup(facts, keys, MEASUREMENT_KEY, "anti")
    return updates.unionByName(unchanged_facts, allowMissingColumns=True)


def restate_annual_totals(facts: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute reportable totals before and after the updates per corrected substance and year."""
    is_update = col("is_winner")
    value = col("value")
    stored = facts.select(*FACT_COLUMNS, lit(False).alias("is_winner"))
    totals_by_key = (
        stored.union(updates.select(*FACT_COLUMNS, lit(True)))
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            bool_or(~is_update).alias("was_stored"),
            bool_or(is_update).alias("is_winner"),
            sum_where(~is_update & is_reportable(value), value).alias("stored"),
            sum_where(is_update & is_reportable(value), value).alias("filed"),
        )
    )
    return (
        totals_by_key.groupBy("section", "substance", "year")
        .agg(
            count_if(is_update & col("was_stored")).alias("replaced_keys"),
            count_if(is_update & ~col("was_stored")).alias("added_keys"),
            F.sum("stored").alias("old_tonnes"),
            F.sum(when(is_update, col("filed")).otherwise(col("stored"))).alias(
                "new_tonnes"
            ),
        )
        .where("replaced_keys + added_keys > 0")
    )
