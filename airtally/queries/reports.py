"""Queries for the report view and report tables, computed for all sections at once.

Each query takes an optional `Selection` to filter by section, years, regions, substances and codes.
"""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import reports, view
from airtally.operators.catalogs import substance_labels
from airtally.operators.dimensions import without_fanout
from airtally.operators.display import with_display_headers
from airtally.operators.selection import DISTRICT, EVERYTHING, REGION, Selection
from airtally.plans.summary import store_summary
from airtally.queries.inputs import get_output_warehouse, section_scope
from airtally.queries.sql_parts import (
    REPORT_VIEW,
    SUBSTANCE_LABELS,
    round_half_even_sql,
    report_view_sql,
)
from airtally.sources.star_store import open_star


def enriched_view(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the base report view: positive facts with descriptions, location names and labels."""
    return view.enriched_view(open_star(spark, sf_dir), selection)


ENRICHED_VIEW_SQL = f"WITH {REPORT_VIEW} SELECT * EXCLUDE (exact) FROM report_view"


def enriched_view_without_fanout(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the view with one row per fact, using its first description and location names."""
    return view.enriched_view(without_fanout(open_star(spark, sf_dir)), selection)


ENRICHED_VIEW_WITHOUT_FANOUT_SQL = f"""
WITH first_indicators AS (
    SELECT DISTINCT ON (code) * FROM stored_indicators ORDER BY indicator NULLS LAST
),
first_locations AS (
    SELECT DISTINCT ON (oktmo_code) * FROM stored_locations
    ORDER BY region NULLS LAST, municipal_district NULLS LAST, municipal_formation NULLS LAST
),
{report_view_sql("once", "stored_emissions", "first_indicators", "stored_substances", "first_locations")}
SELECT * EXCLUDE (exact) FROM once
"""


def report_summary_table(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize a summary table that can serve any selection without scanning the facts.

    The table is written to the warehouse folder `target` for use by `write_stored_reports`. The
    returned rows omit the two exact-sum component columns.
    """
    summary_df = store_summary(
        open_star(spark, sf_dir), get_output_warehouse(spark, target, "summary")
    )
    return summary_df.drop("whole_tonnes", "grams")


REPORT_SUMMARY_TABLE_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, year, region, municipal_district, code, indicator, substance, substance_display,
       count(*) AS row_count, sum(value) AS tonnes
FROM report_view
GROUP BY ALL
"""


def top_regions_by_substance(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the 15 highest-emitting regions, broken down by substance."""
    return reports.top_regions_by_substance(section_scope(spark, sf_dir, selection))


TOP_REGIONS_BY_SUBSTANCE_SQL = f"""
WITH {REPORT_VIEW},
ranked AS (
    SELECT section, region,
           row_number() OVER (PARTITION BY section ORDER BY sum(exact) DESC, region) AS place
    FROM report_view
    WHERE region IS NOT NULL
    GROUP BY section, region
)
SELECT section, region, place::INTEGER AS region_rank, substance_display,
       sum(exact)::DOUBLE AS tonnes,
       count(DISTINCT substance_display) OVER (PARTITION BY section)::INTEGER AS series_count
FROM report_view JOIN ranked USING (section, region)
WHERE place <= 15
GROUP BY section, region, place, substance_display
"""


def top_district_names_by_substance(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return emissions by substance for the top 15 district names, aggregated across regions."""
    return reports.top_locations_by_substance(
        section_scope(spark, sf_dir, selection), DISTRICT
    )


TOP_DISTRICT_NAMES_BY_SUBSTANCE_SQL = f"""
WITH {REPORT_VIEW},
ranked AS (
    SELECT section, municipal_district,
           row_number() OVER (PARTITION BY section ORDER BY sum(exact) DESC, municipal_district)
               AS place
    FROM report_view
    WHERE municipal_district IS NOT NULL
    GROUP BY section, municipal_district
)
SELECT section, municipal_district, place::INTEGER AS district_rank, substance_display,
       sum(exact)::DOUBLE AS tonnes
FROM report_view JOIN ranked USING (section, municipal_district)
WHERE place <= 15
GROUP BY ALL
"""


def region_totals(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Sum emissions per region across all substances, ranked in ascending order."""
    return reports.region_totals(section_scope(spark, sf_dir, selection))


REGION_TOTALS_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, region, sum(exact)::DOUBLE AS tonnes,
       row_number() OVER (PARTITION BY section ORDER BY sum(exact), region)::INTEGER AS position
FROM report_view
WHERE region IS NOT NULL
GROUP BY section, region
"""


def sum_by_district(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Sum emissions per district, with no top-N limit."""
    return reports.sum_tonnes_by(
        section_scope(spark, sf_dir, selection), REGION, DISTRICT
    )


def _tonnes_by_sql(first: str, second: str) -> str:
    return f"""
WITH {REPORT_VIEW}
SELECT section, {first}, {second}, sum(value) AS tonnes
FROM report_view
WHERE {first} IS NOT NULL AND {second} IS NOT NULL
GROUP BY ALL
"""


SUM_BY_DISTRICT_SQL = _tonnes_by_sql(REGION, DISTRICT)


def sum_by_location_substance(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Sum emissions per location and substance label at the selection's location level."""
    scope = section_scope(spark, sf_dir, selection)
    return reports.sum_tonnes_by(scope, selection.level, "substance_display")


SUM_BY_LOCATION_SUBSTANCE_SQL = _tonnes_by_sql(REGION, "substance_display")


def annual_substance_totals(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Sum annual emissions per substance code, without merging substances that share a label."""
    return reports.sum_tonnes_by(
        section_scope(spark, sf_dir, selection), "substance", "year"
    )


ANNUAL_SUBSTANCE_TOTALS_SQL = _tonnes_by_sql("substance", "year")


def top_districts(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the 20 highest-emitting districts, keyed by both region and district name."""
    return reports.top_districts(section_scope(spark, sf_dir, selection))


TOP_DISTRICTS_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, region, municipal_district, sum(exact)::DOUBLE AS tonnes,
       row_number() OVER (
           PARTITION BY section ORDER BY sum(exact) DESC, region, municipal_district
       )::INTEGER AS district_rank
FROM report_view
WHERE region IS NOT NULL AND municipal_district IS NOT NULL
GROUP BY section, region, municipal_district
QUALIFY district_rank <= 20
"""


def totals_by_code(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Sum emissions per indicator code and description, ranked in descending order."""
    return reports.totals_by_code(section_scope(spark, sf_dir, selection))


TOTALS_BY_CODE_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, code, indicator, sum(exact)::DOUBLE AS tonnes,
       row_number() OVER (PARTITION BY section ORDER BY sum(exact) DESC, code, indicator)::INTEGER
           AS position
FROM report_view
WHERE indicator IS NOT NULL
GROUP BY section, code, indicator
"""


def annual_series_by_substance(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return annual emissions per substance label for the trend charts."""
    return reports.annual_series_by_substance(section_scope(spark, sf_dir, selection))


ANNUAL_SERIES_BY_SUBSTANCE_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, year, substance_display, sum(value) AS tonnes,
       count(DISTINCT substance_display) OVER (PARTITION BY section)::INTEGER AS series_count
FROM report_view
WHERE year IS NOT NULL
GROUP BY section, year, substance_display
"""


def annual_series_by_code(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return annual emissions per indicator code and description."""
    return reports.annual_series_by_code(section_scope(spark, sf_dir, selection))


ANNUAL_SERIES_BY_CODE_SQL = f"""
WITH {REPORT_VIEW}
SELECT section, year, code, indicator, sum(value) AS tonnes
FROM report_view
WHERE year IS NOT NULL AND indicator IS NOT NULL
GROUP BY ALL
"""


def year_over_year(
    spark: SparkSession,
    sf_dir: str,
    selection: Selection = EVERYTHING,
    *,
    change_text: bool = False,
) -> DataFrame:
    """Compare each substance's annual total to its previous available year and label the trend."""
    scope = section_scope(spark, sf_dir, selection)
    labels_df = substance_labels(scope.star.substances)
    return reports.year_over_year(scope, labels_df, change_text=change_text)


def changes_sql(rows: str, by: str) -> str:
    """Build SQL for each substance's unrounded year-over-year percentage `change` per report."""
    return f"""
    SELECT *, if(previous = 0, 0, (total - previous) / previous * 100) AS change
    FROM (
        SELECT {by}, substance, year, sum(exact)::DOUBLE AS total,
               lag(year) OVER series AS previous_year,
               lag(sum(exact)::DOUBLE) OVER series AS previous
        FROM {rows}
        WHERE year IS NOT NULL
        GROUP BY {by}, substance, year
        WINDOW series AS (PARTITION BY {by}, substance ORDER BY year)
    )
    WHERE previous_year IS NOT NULL
"""


YEAR_OVER_YEAR_SQL = f"""
WITH {REPORT_VIEW}, {SUBSTANCE_LABELS}, changes AS ({changes_sql("report_view", "section")})
SELECT section, substance, coalesce(label, substance) AS label, year, previous_year,
       {round_half_even_sql("change", 1)} AS change_pct, {round_half_even_sql("total", 1)} AS tonnes,
       CASE sign(change) WHEN 1 THEN 'Рост' WHEN -1 THEN 'Спад' ELSE 'Без изменений' END AS trend
FROM changes LEFT JOIN substance_labels USING (substance)
"""


def detail_by_region(
    spark: SparkSession,
    sf_dir: str,
    selection: Selection = EVERYTHING,
    *,
    headers: bool = False,
) -> DataFrame:
    """Sum tonnes per region, indicator, substance and year; `headers` applies display headers."""
    detail_df = reports.detail_table(section_scope(spark, sf_dir, selection), REGION)
    return with_display_headers(detail_df) if headers else detail_df


def detail_by_district(
    spark: SparkSession,
    sf_dir: str,
    selection: Selection = EVERYTHING,
    *,
    headers: bool = False,
) -> DataFrame:
    """Sum tonnes per district, indicator, substance and year; `headers` applies display headers."""
    detail_df = reports.detail_table(section_scope(spark, sf_dir, selection), DISTRICT)
    return with_display_headers(detail_df) if headers else detail_df


def detail_sql(rows: str, by: str, *location_columns: str) -> str:
    """Build SQL for each report's detail table at the grain of the given location columns."""
    keys = [
        by,
        *location_columns,
        "code",
        "indicator",
        "substance",
        "substance_display",
        "year",
    ]
    return f"""
    SELECT {", ".join(keys)},
           {round_half_even_sql("sum(exact)", 2)} AS tonnes,
           {round_half_even_sql("sum(exact)::DOUBLE / 1000", 3)} AS kilotonnes
    FROM {rows}
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
    GROUP BY ALL
"""


_REGION_DETAIL = detail_sql("report_view", "section", REGION)
_DISTRICT_DETAIL = detail_sql("report_view", "section", REGION, DISTRICT)
DETAIL_BY_REGION_SQL = f"WITH {REPORT_VIEW} {_REGION_DETAIL}"
DETAIL_BY_DISTRICT_SQL = f"WITH {REPORT_VIEW} {_DISTRICT_DETAIL}"


def stats_by_substance(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return sum, mean, median and max of region and district detail rows per substance label."""
    return reports.detail_statistics(
        section_scope(spark, sf_dir, selection), "substance_display"
    )


def stats_by_code(
    spark: SparkSession, sf_dir: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return sum, mean, median and max of region and district detail rows per indicator code."""
    return reports.detail_statistics(section_scope(spark, sf_dir, selection), "code")


def _statistics_sql(key: str) -> str:
    return f"""
WITH {REPORT_VIEW},
details AS (
    SELECT 'region' AS level, * FROM ({_REGION_DETAIL})
    UNION ALL BY NAME
    SELECT 'municipal_district' AS level, * FROM ({_DISTRICT_DETAIL})
)
SELECT section, level, {key},
       {round_half_even_sql("sum(hundredths) / 100", 1)} AS sum_t,
       {round_half_even_sql("sum(hundredths) / (100 * count(*))", 1)} AS mean_t,
       {round_half_even_sql("median(hundredths) / 100", 1)} AS median_t,
       {round_half_even_sql("max(tonnes)", 1)} AS max_t
FROM (SELECT *, round(tonnes * 100)::BIGINT AS hundredths FROM details)
GROUP BY ALL
"""


STATS_BY_SUBSTANCE_SQL = _statistics_sql("substance_display")
STATS_BY_CODE_SQL = _statistics_sql("code")
