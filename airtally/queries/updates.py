"""Queries that incrementally update a copy of the stored tables."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from airtally.operators import corrections
from airtally.operators.census import Census
from airtally.plans import update
from airtally.plans.summary import SUMMARY, store_summary
from airtally.queries.inputs import get_output_warehouse
from airtally.queries.sql_parts import (
    LATEST_FILINGS,
    clean_records_sql,
    report_view_sql,
)
from airtally.schemas import FACT_COLUMNS
from airtally.sources.scratch import materialize
from airtally.sources.star_store import shallow_clone_source_star, read_snapshot_star
from airtally.sources.tables import read_table
from airtally.sources.warehouse import Warehouse
from airtally.star import FACTS, SOURCE_NAMES, WAREHOUSE_NAMES

PUBLICATIONS = 3


def merge_late_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert late records and return the fact table. Upserted rows have a `record_id`."""
    warehouse = shallow_clone_source_star(
        Warehouse.in_scratch(spark, "merge"), sf_dir, [FACTS]
    )
    with warehouse.revise() as revision:
        update.upsert_facts(revision, read_table(spark, sf_dir, "late_records"))
    return warehouse.read(FACTS).select(*FACT_COLUMNS, "record_id")


MERGE_LATE_RECORDS_SQL = f"""
WITH {LATEST_FILINGS}
SELECT * FROM winners
UNION ALL
SELECT *, NULL
FROM stored_emissions ANTI JOIN winners USING (section, code, substance, oktmo_code, year)
"""


def merge_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new dimension rows from the late records and return the inserted rows."""
    dim_names = WAREHOUSE_NAMES[1:]
    warehouse = shallow_clone_source_star(
        Warehouse.in_scratch(spark, "merge"), sf_dir, dim_names
    )
    late_df = read_table(spark, sf_dir, "late_records")
    with warehouse.revise() as revision:
        update.extend_dimensions(revision, Census.take(late_df, update.LATE_ORDER))

    added_dfs, snapshot = [], warehouse.snapshot()
    for name, source_name in zip(dim_names, SOURCE_NAMES[1:]):
        added_df = snapshot.read(name).subtract(revision.base.read(name))
        added_df = added_df.toDF("dimension_key", "name", *added_df.columns[2:])
        added_dfs.append(added_df.select(lit(source_name).alias("dimension"), "*"))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), added_dfs
    )


MERGE_DIMENSIONS_SQL = f"""
WITH {clean_records_sql("late_records")}
SELECT 'stored_locations' AS dimension, oktmo_code AS dimension_key, municipal_formation AS name,
       municipal_district, region
FROM (
    SELECT oktmo_code, municipal_formation, municipal_district, region FROM clean
    EXCEPT SELECT * FROM stored_locations
)
UNION ALL
SELECT 'stored_indicators', code, indicator, NULL, NULL
FROM (SELECT code, indicator FROM clean EXCEPT SELECT * FROM stored_indicators)
UNION ALL
SELECT 'stored_substances', substance, arg_min_null(source_type, record_id), NULL, NULL
FROM clean ANTI JOIN stored_substances USING (substance)
GROUP BY substance
"""


def publish_late_returns(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Publish all late records in batches by ascending `record_id` and return the final summary.

    The warehouse at `target` is initialized with a copy of the stored tables and their summary.
    """
    warehouse = shallow_clone_source_star(
        get_output_warehouse(spark, target, "publication"), sf_dir
    )
    store_summary(read_snapshot_star(warehouse.snapshot()), warehouse)
    late_df = read_table(spark, sf_dir, "late_records")
    min_id, max_id = late_df.agg(F.min("record_id"), F.max("record_id")).first()
    if min_id is not None:
        bounds = {
            min_id + (max_id + 1 - min_id) * n // PUBLICATIONS
            for n in range(PUBLICATIONS + 1)
        }
        for start, end in pairwise(sorted(bounds)):
            batch_df = late_df.where(col("record_id").between(start, end - 1))
            update.publish_late_returns(warehouse, batch_df)
    return warehouse.read(SUMMARY).drop("whole_tonnes", "grams")


PUBLISH_LATE_RETURNS_SQL = f"""
WITH {clean_records_sql("late_records")},
facts AS ({MERGE_LATE_RECORDS_SQL}),
indicators AS (
    FROM stored_indicators
    UNION ALL (SELECT code, indicator FROM clean EXCEPT FROM stored_indicators)
),
substances AS (
    FROM stored_substances
    UNION ALL
    SELECT substance, arg_min_null(source_type, record_id)
    FROM clean ANTI JOIN stored_substances USING (substance)
    GROUP BY substance
),
locations AS (
    FROM stored_locations
    UNION ALL (
        SELECT oktmo_code, municipal_formation, municipal_district, region FROM clean
        EXCEPT FROM stored_locations
    )
),
{report_view_sql("merged_view", "facts", "indicators", "substances", "locations")}
SELECT section, year, region, municipal_district, code, indicator, substance, substance_display,
       count(*) AS row_count, sum(value) AS tonnes
FROM merged_view
GROUP BY ALL
"""


def restate_annual_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each substance's published annual total before and after applying late records."""
    filings_df = corrections.get_valid_filings(
        read_table(spark, sf_dir, "late_records")
    )
    latest_df = materialize(corrections.get_latest_filings(filings_df), "winners")
    facts_df = read_table(spark, sf_dir, "stored_emissions")
    affected_df = facts_df.where(
        col("year").isin(corrections.collect_distinct_years(latest_df))
    )
    return corrections.restate_annual_totals(affected_df, latest_df)


RESTATE_ANNUAL_TOTALS_SQL = f"""
WITH {LATEST_FILINGS},
counts AS (
    SELECT section, substance, year,
           count(was_stored) AS replaced_keys, count(*) - count(was_stored) AS added_keys
    FROM winners
    LEFT JOIN (SELECT DISTINCT * EXCLUDE (value), true AS was_stored FROM stored_emissions)
        USING (section, code, substance, oktmo_code, year)
    GROUP BY ALL
),
published AS (
    SELECT section, substance, year, sum(value) AS tonnes
    FROM stored_emissions WHERE value > 0 AND isfinite(value) GROUP BY ALL
),
restated AS (
    SELECT section, substance, year, sum(value) AS tonnes
    FROM ({MERGE_LATE_RECORDS_SQL}) WHERE value > 0 AND isfinite(value) GROUP BY ALL
)
SELECT counts.*, coalesce(published.tonnes, 0) AS old_tonnes,
       coalesce(restated.tonnes, 0) AS new_tonnes
FROM counts
LEFT JOIN published USING (section, substance, year)
LEFT JOIN restated USING (section, substance, year)
"""


def reload_recent_years(
    spark: SparkSession, sf_dir: str, since: int | None = None
) -> DataFrame:
    """Reload the release's years from `since` onward and return the table's row counts and totals.

    The cutoff defaults to the latest stored year. Older years are not rewritten.
    """
    warehouse = shallow_clone_source_star(
        Warehouse.in_scratch(spark, "reload"), sf_dir, [FACTS]
    )
    if since is None:
        (since,) = warehouse.read(FACTS).agg(F.max("year")).first()
    recent_df = update.records_since(
        read_table(spark, sf_dir, "emission_records"), since
    )
    with warehouse.revise() as revision:
        reloaded_years = update.replace_years(revision, recent_df)
    origin = when(col("year").isin(reloaded_years), "reloaded").otherwise("kept")
    metrics = [count("*").alias("row_count"), F.sum("value").alias("tonnes")]
    return (
        warehouse.read(FACTS)
        .groupBy("section", "year")
        .agg(origin.alias("origin"), *metrics)
    )


RELOAD_RECENT_YEARS_SQL = f"""
WITH {clean_records_sql("emission_records")},
recent AS (
    SELECT * FROM clean WHERE year >= coalesce((SELECT max(year) FROM stored_emissions), year)
)
SELECT section, year, origin, count(*) AS row_count, sum(value) AS tonnes
FROM (
    SELECT section, year, value, 'reloaded' AS origin FROM recent
    UNION ALL
    SELECT section, year, value, 'kept' FROM stored_emissions ANTI JOIN recent USING (year)
)
GROUP BY ALL
"""
