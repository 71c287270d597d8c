"""Queries on the geographic distribution of stored emissions."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import geography, lineage
from airtally.queries.inputs import section_scope
from airtally.queries.sql_parts import POSITIVE_FACTS, REPORT_VIEW, TERRITORY_REGIONS
from airtally.sources.star_store import open_star, open_table
from airtally.star import FACTS, LOCATIONS


def geography_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up annual totals from municipality to section, with each row's share of its parent."""
    return geography.geography_rollup(section_scope(spark, sf_dir))


GEOGRAPHY_ROLLUP_SQL = f"""
WITH {REPORT_VIEW},
levels AS (
    SELECT section, year,
           (3 - grouping(region) - grouping(municipal_district) - grouping(municipal_formation))
               ::INTEGER AS depth,
           region, municipal_district, municipal_formation, sum(value) AS tonnes
    FROM report_view
    WHERE year IS NOT NULL
    GROUP BY section, year, ROLLUP (region, municipal_district, municipal_formation)
)
SELECT *,
       CASE WHEN depth > 0 THEN tonnes / sum(tonnes) OVER (
           PARTITION BY section, year, depth,
                        if(depth > 1, region, NULL), if(depth > 2, municipal_district, NULL)
       ) END AS parent_share
FROM levels
"""


def top_territories_per_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 highest-emitting territories per section, year and region."""
    return geography.top_territories_per_region(open_star(spark, sf_dir))


TOP_TERRITORIES_PER_REGION_SQL = f"""
WITH {POSITIVE_FACTS}, {TERRITORY_REGIONS}
SELECT section, year, region, oktmo_code,
       row_number() OVER (peers ORDER BY sum(exact) DESC, oktmo_code)::INTEGER AS territory_rank,
       sum(exact)::DOUBLE AS tonnes,
       sum(exact)::DOUBLE / nullif(sum(sum(exact)) OVER peers, 0)::DOUBLE AS region_share
FROM dated JOIN territory_regions USING (oktmo_code)
WHERE region IS NOT NULL
GROUP BY section, year, region, oktmo_code
WINDOW peers AS (PARTITION BY section, year, region)
QUALIFY territory_rank <= 15
"""


def emission_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the top territories that account for 50% and 90% of each substance's annual total."""
    return geography.emission_concentration(open_table(spark, sf_dir, FACTS))


EMISSION_CONCENTRATION_SQL = f"""
WITH {POSITIVE_FACTS},
ranked AS (
    SELECT section, substance, year, sum(exact) AS own,
           row_number() OVER largest_first AS place,
           sum(sum(exact)) OVER largest_first AS running,
           sum(sum(exact)) OVER (PARTITION BY section, substance, year) AS total
    FROM dated
    GROUP BY section, substance, year, oktmo_code
    WINDOW largest_first AS (
        PARTITION BY section, substance, year ORDER BY sum(exact) DESC, oktmo_code
    )
)
SELECT section, substance, year, count(*) AS territory_count, sum(own)::DOUBLE AS tonnes,
       max(own)::DOUBLE AS largest_tonnes,
       min(place) FILTER (2 * running >= total) AS territories_for_half,
       min(place) FILTER (10 * running >= 9 * total) AS territories_for_90
FROM ranked
GROUP BY ALL
"""


def territory_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link territory codes that refer to the same location so their time series can be combined."""
    return lineage.territory_lineage(open_table(spark, sf_dir, LOCATIONS))


TERRITORY_LINEAGE_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT a.oktmo_code AS code, b.oktmo_code AS other
    FROM stored_locations a
    JOIN stored_locations b USING (region, municipal_district, municipal_formation)
    WHERE a.oktmo_code <> b.oktmo_code
),
reach AS (
    SELECT oktmo_code, oktmo_code AS reached FROM stored_locations WHERE oktmo_code IS NOT NULL
    UNION
    SELECT oktmo_code, other FROM reach JOIN links ON code = reached
)
SELECT oktmo_code, min(reached) AS lineage_code, count(*) AS code_count FROM reach GROUP BY ALL
"""


def lineage_annual_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each location's annual emissions per substance across all its territory codes."""
    return lineage.lineage_annual_totals(open_star(spark, sf_dir))


LINEAGE_ANNUAL_TOTALS_SQL = f"""
WITH {POSITIVE_FACTS}
SELECT coalesce(lineage_code, oktmo_code) AS lineage_code, section, substance, year,
       count(DISTINCT oktmo_code) AS reporting_codes, sum(value) AS tonnes
FROM dated LEFT JOIN ({TERRITORY_LINEAGE_SQL}) USING (oktmo_code)
GROUP BY ALL
"""
