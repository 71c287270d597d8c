"""Data quality queries that validate stored tables and explain discrepancies in report totals."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import geography, integrity, place_names
from airtally.plans.validate import validate_folder
from airtally.queries.inputs import section_scope
from airtally.queries.sql_parts import POSITIVE_FACTS, REPORT_VIEW, TERRITORY_REGIONS
from airtally.sources.star_store import open_star, open_table
from airtally.star import LOCATIONS

_DIMENSION_KEYS = {
    "stored_indicators": "code",
    "stored_substances": "substance",
    "stored_locations": "oktmo_code",
}


def validate_stored_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each stored table's row count, columns and number of missing fact keys."""
    return validate_folder(spark, sf_dir).profile.drop("key_count", "tonnes")


VALIDATE_STORED_TABLES_SQL = """
SELECT 'stored_emissions' AS table_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE stored_emissions)) AS column_names,
       count(*) = 0 AS is_empty, NULL::BIGINT AS missing_keys, NULL::BIGINT AS missing_keys_not_in
FROM stored_emissions
""" + "".join(
    f"""
UNION ALL
SELECT '{table}', count(*), (SELECT string_agg(column_name, ',') FROM (DESCRIBE {table})),
       count(*) = 0,
       (SELECT count(DISTINCT f.{key}) FROM stored_emissions f ANTI JOIN {table} USING ({key})),
       (SELECT count(DISTINCT f.{key}) FROM stored_emissions f
        WHERE f.{key} NOT IN (SELECT d.{key} FROM {table} d))
FROM {table}
""" for table, key in _DIMENSION_KEYS.items()
)


def table_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of the stored tables: the first two rows of each, as JSON."""
    return integrity.table_samples(open_star(spark, sf_dir))


def orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fact keys missing from a dimension, with the affected row count and tonnes per key."""
    return integrity.orphan_keys(open_star(spark, sf_dir))


ORPHAN_KEYS_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS dimension, {key} AS missing_key, count(*) AS fact_rows, sum(value) AS tonnes
FROM stored_emissions ANTI JOIN {table} USING ({key})
WHERE {key} IS NOT NULL
GROUP BY {key}
""" for table, key in _DIMENSION_KEYS.items())


def join_fanout_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dimension keys that cause join fan-out in the report view, with their extra tonnes."""
    return integrity.fanout_audit(open_star(spark, sf_dir))


JOIN_FANOUT_AUDIT_SQL = f"WITH {POSITIVE_FACTS}" + "UNION ALL".join(f"""
SELECT '{table}' AS dimension, {key} AS dimension_key, n AS dimension_rows,
       count(value) AS fact_rows, coalesce(sum(value), 0) AS tonnes,
       coalesce(sum(value), 0) * (n - 1) AS extra_tonnes
FROM (SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL HAVING n > 1)
LEFT JOIN positive USING ({key})
GROUP BY {key}, n
""" for table, key in _DIMENSION_KEYS.items() if key != "substance")


def region_totals_without_fanout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return region totals with each fact counted once, alongside the inflated report totals."""
    return geography.region_totals_without_fanout(open_star(spark, sf_dir))


REGION_TOTALS_WITHOUT_FANOUT_SQL = f"""
WITH {REPORT_VIEW}, {POSITIVE_FACTS}, {TERRITORY_REGIONS}
SELECT section, region, sum(once) AS tonnes, sum(reported) AS reported_tonnes
FROM (
    SELECT section, region, value AS once, 0 AS reported
    FROM positive LEFT JOIN territory_regions USING (oktmo_code)
    UNION ALL
    SELECT section, region, 0, value FROM report_view
)
GROUP BY ALL
"""


def unattributed_tonnes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tonnes excluded from breakdowns by a null region, district, description or year."""
    return geography.unattributed_tonnes(open_star(spark, sf_dir))


UNATTRIBUTED_TONNES_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, sum(value) AS total_t,
       sum(if(region IS NULL, value, 0)) AS no_region_t,
       sum(if(municipal_district IS NULL, value, 0)) AS no_district_t,
       sum(if(indicator IS NULL, value, 0)) AS no_indicator_t,
       sum(if(year IS NULL, value, 0)) AS no_year_t,
       sum(if(region || indicator || year IS NULL, 0, value)) AS region_detail_t,
       sum(if(region || municipal_district || indicator || year IS NULL, 0, value))
           AS district_detail_t
FROM report_view
GROUP BY section
"""


def namesake_districts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return district names whose totals are merged across regions, with each region's tonnes."""
    return geography.find_shared_district_names(section_scope(spark, sf_dir))


NAMESAKE_DISTRICTS_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, municipal_district, region, sum(value) AS tonnes,
       (count(*) OVER name)::INTEGER AS region_count, sum(sum(value)) OVER name AS merged_tonnes
FROM report_view
WHERE region IS NOT NULL AND municipal_district IS NOT NULL
GROUP BY section, municipal_district, region
WINDOW name AS (PARTITION BY section, municipal_district)
QUALIFY region_count > 1
"""


def place_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return places that reports split into separate groups because of spelling variants."""
    return place_names.spelling_variants(open_table(spark, sf_dir, LOCATIONS))
