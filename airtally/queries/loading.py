"""Queries that build the star schema from a release and write it to storage."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from airtally.operators import dimensions, place_names
from airtally.plans.load import load_release
from airtally.plans.stored_view import VIEW, StoredView
from airtally.queries.inputs import read_clean_release, open_source_release
from airtally.queries.releases import CLEAN_RELEASE
from airtally.queries.sql_parts import LOADED_STAR, LOADED_VIEW, REPORT_VIEW
from airtally.schemas import MEASUREMENT_KEY
from airtally.sources import star_store
from airtally.sources.warehouse import Warehouse
from airtally.star import FACTS, INDICATORS, LOCATIONS, SUBSTANCES

_LOADED = f"{CLEAN_RELEASE}, {LOADED_STAR}"


class SimulatedLoadFailure(Exception):
    """Raised to deliberately abort a load between two table writes."""


def dim_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the indicator dimension: every distinct pair of code and description."""
    indicators = dimensions.build_indicator_dimension(read_clean_release(spark, sf_dir))
    return _write_and_read_dimension(INDICATORS, indicators)


DIM_INDICATORS_SQL = f"WITH {_LOADED} SELECT * FROM indicator_codes"


def dim_substances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the substance dimension: each substance with the name from its first clean record."""
    substances = dimensions.build_substance_dimension(
        read_clean_release(spark, sf_dir), ["record_no"]
    )
    return _write_and_read_dimension(SUBSTANCES, substances)


DIM_SUBSTANCES_SQL = f"WITH {_LOADED} SELECT * FROM substance_types"


def dim_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the location dimension: every distinct territory code with its place names."""
    locations = dimensions.build_location_dimension(read_clean_release(spark, sf_dir))
    return _write_and_read_dimension(LOCATIONS, locations)


DIM_LOCATIONS_SQL = f"WITH {_LOADED} SELECT * FROM location_codes"


def territory_name_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write an SCD Type 2 location dimension with one set of place names per territory and year."""
    history_df = place_names.territory_name_history(read_clean_release(spark, sf_dir))
    return Warehouse.in_scratch(spark, "dimension").store(
        "location_history", history_df
    )


TERRITORY_NAME_HISTORY_SQL = f"""
WITH {CLEAN_RELEASE},
yearly AS (
    SELECT oktmo_code, year, struct_pack(municipal_formation, municipal_district, region) AS names
    FROM clean
    WHERE oktmo_code IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY oktmo_code, year ORDER BY record_no) = 1
),
starts AS (
    SELECT * FROM yearly
    QUALIFY names IS DISTINCT FROM lag(names) OVER (PARTITION BY oktmo_code ORDER BY year)
)
SELECT oktmo_code, year AS from_year,
       lead(year) OVER (PARTITION BY oktmo_code ORDER BY year) - 1 AS to_year,
       names.municipal_formation, names.municipal_district, names.region
FROM starts
"""


def dated_district_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the release's yearly district totals, using the SCD dimension to avoid fan-out."""
    return place_names.dated_district_totals(read_clean_release(spark, sf_dir))


DATED_DISTRICT_TOTALS_SQL = f"""
WITH {CLEAN_RELEASE},
named AS (
    SELECT section, year, oktmo_code, value,
           first(region) OVER filed AS region,
           first(municipal_district) OVER filed AS municipal_district
    FROM clean
    WHERE oktmo_code IS NOT NULL AND year IS NOT NULL
    WINDOW filed AS (PARTITION BY oktmo_code, year ORDER BY record_no)
)
SELECT section, year, region, municipal_district,
       count(DISTINCT oktmo_code) AS territory_count, sum(value) AS tonnes
FROM named
WHERE value > 0
GROUP BY ALL
"""


def write_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the release as one fact and three dimension tables, and return the stored facts."""
    warehouse = Warehouse.in_scratch(spark, "star")
    load_release(
        open_source_release(spark, sf_dir), warehouse, strict=False, validate=False
    )
    return warehouse.read(FACTS)


WRITE_STAR_SCHEMA_SQL = f"WITH {_LOADED} SELECT * FROM air_emissions"


def etl_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test failure recovery: load over existing tables, abort after the fact write, then rerun.

    Return the final size of each table, which must match that of a single uninterrupted load.
    """

    def inject_failure(table: str) -> None:
        raise SimulatedLoadFailure(f"Stopped after writing {table}")

    warehouse = star_store.shallow_clone_source_star(
        Warehouse.in_scratch(spark, "drill"), sf_dir
    )
    release = open_source_release(spark, sf_dir)
    with suppress(SimulatedLoadFailure):
        load_release(release, warehouse, strict=False, on_written=inject_failure)
    load_summary = load_release(release, warehouse, strict=False)
    return load_summary.validation.profile.select(
        "table_name", "row_count", "key_count", "tonnes"
    )


ETL_RESTART_AFTER_STOP_SQL = f"""
WITH {_LOADED}
SELECT 'air_emissions' AS table_name, count(*) AS row_count,
       count(DISTINCT oktmo_code) AS key_count, sum(value) AS tonnes
FROM air_emissions
UNION ALL SELECT 'indicator_codes', count(*), count(DISTINCT code), NULL FROM indicator_codes
UNION ALL SELECT 'substance_types', count(*), count(DISTINCT substance), NULL FROM substance_types
UNION ALL SELECT 'location_codes', count(*), count(DISTINCT oktmo_code), NULL FROM location_codes
"""


def refresh_enriched_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the report view, load the release into its base tables, then refresh the view.

    Return the view's row count and tonnes per section at each stage: `first`, `stale`, `refreshed`.
    """
    warehouse = star_store.shallow_clone_source_star(
        Warehouse.in_scratch(spark, "star"), sf_dir
    )
    view = StoredView(str(warehouse.root), Warehouse.in_scratch(spark, "view"))
    stages = {"first": view.refresh().read(VIEW)}
    load_release(
        open_source_release(spark, sf_dir), warehouse, strict=False, validate=False
    )
    stages["stale"] = view.store.read(VIEW)
    stages["refreshed"] = view.refresh().read(VIEW)
    stage_totals = [
        df.groupBy("section")
        .agg(count("*").alias("row_count"), F.sum("value").alias("tonnes"))
        .select(lit(stage).alias("stage"), "*")
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.union, stage_totals)


REFRESH_ENRICHED_VIEW_SQL = f"""
WITH {_LOADED}, {REPORT_VIEW}, {LOADED_VIEW}
SELECT stage, section, count(*) AS row_count, sum(value) AS tonnes
FROM (
    SELECT unnest(['first', 'stale']) AS stage, section, value FROM report_view
    UNION ALL
    SELECT 'refreshed', section, value FROM loaded_view
)
GROUP BY ALL
"""


def fact_lookups(
    spark: SparkSession, sf_dir: str, sought: dict | None = None
) -> DataFrame:
    """Write the facts in a lookup-optimized layout and run one lookup per entry of `sought`.

    Defaults to looking up the maximum section, code, substance, territory and year.
    """
    warehouse = Warehouse.in_scratch(spark, "lookups")
    with warehouse.revise() as revision:
        star_store.write_facts(revision, star_store.open_table(spark, sf_dir, FACTS))
    facts_df = warehouse.read(FACTS)
    sought = (
        sought
        or facts_df.agg(*(F.max(c).alias(c) for c in MEASUREMENT_KEY)).first().asDict()
    )
    result_dfs = [
        facts_df.where(col(column) == lit(value)).select(
            lit(column).alias("lookup"), "*"
        )
        for column, value in sought.items()
    ]
    return reduce(DataFrame.union, result_dfs)


FACT_LOOKUPS_SQL = "UNION ALL".join(f"""
SELECT '{column}' AS lookup, * FROM stored_emissions
WHERE {column} = (SELECT max({column}) FROM stored_emissions)
""" for column in MEASUREMENT_KEY)


def _write_and_read_dimension(name: str, rows: DataFrame) -> DataFrame:
    warehouse = Warehouse.in_scratch(rows.sparkSession, "dimension")
    with warehouse.revise() as revision:
        star_store.write_dimension(revision, name, rows)
    return warehouse.read(name)
