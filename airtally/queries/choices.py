"""Queries for the labels, filter options and defaults used to build a selection."""

from pyspark.sql import DataFrame, SparkSession

from airtally.operators import catalogs
from airtally.queries.sql_parts import POSITIVE_FACTS, REPORT_VIEW, SUBSTANCE_LABELS
from airtally.sources.star_store import open_star, open_table
from airtally.star import INDICATORS

_CODE_LABELS = """
code_labels AS (
    SELECT code, texts,
           code || ' - ' || CASE coalesce(len(texts), 0)
                                 WHEN 0 THEN '(без расшифровки)'
                                 WHEN 1 THEN texts[1]
                                 WHEN 2 THEN texts[1] || '; ' || texts[2]
                                 ELSE texts[1] || '; ' || texts[2] || '...' END AS label
    FROM (
        SELECT code, list_sort(list(DISTINCT indicator) FILTER (indicator IS NOT NULL)) AS texts
        FROM stored_indicators
        WHERE code <> ''
        GROUP BY code
    )
)"""

_OPTIONS = f"""{POSITIVE_FACTS}, {SUBSTANCE_LABELS}, {_CODE_LABELS},
substance_options AS (
    SELECT DISTINCT substance, coalesce(label, substance) AS label
    FROM positive LEFT JOIN substance_labels USING (substance)
),
code_options AS (
    SELECT DISTINCT code, coalesce(label, code || ' - (без расшифровки)') AS label
    FROM positive LEFT JOIN code_labels USING (code)
)"""


def substance_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every known substance with its display label, falling back to its code if unnamed."""
    return catalogs.substance_catalog(open_star(spark, sf_dir))


SUBSTANCE_CATALOG_SQL = f"""
WITH {SUBSTANCE_LABELS}
SELECT substance, coalesce(label, substance) AS label, coalesce(name_count, 0) AS name_count,
       row_number() OVER (ORDER BY substance)::INTEGER AS position
FROM (SELECT substance FROM substance_labels UNION SELECT substance FROM stored_emissions)
LEFT JOIN substance_labels USING (substance)
"""


def code_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every stored indicator code with its descriptions and display label."""
    return catalogs.code_catalog(open_table(spark, sf_dir, INDICATORS))


CODE_CATALOG_SQL = f"""
WITH {_CODE_LABELS}
SELECT code, label, coalesce(len(texts), 0)::INTEGER AS description_count,
       array_to_string(texts, ' | ') AS descriptions,
       row_number() OVER (ORDER BY code)::INTEGER AS position
FROM code_labels
"""


def facet_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sections, years, regions, substances and codes to filter by, in display order."""
    return catalogs.facet_values(open_star(spark, sf_dir))


FACET_VALUES_SQL = f"WITH {REPORT_VIEW}" + "UNION ALL".join(f"""
SELECT '{facet}' AS facet, {facet}::VARCHAR AS facet_value,
       row_number() OVER (ORDER BY {facet})::INTEGER AS position,
       CASE WHEN '{facet}' = 'section' THEN split_part({facet}::VARCHAR, ' - ', 1) END
           AS section_key
FROM (SELECT DISTINCT {facet} FROM report_view WHERE {facet} IS NOT NULL)
""" for facet in ("section", "year", "region", "substance", "code"))


def substance_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return substances that have reportable emissions, with labels, in display order."""
    return catalogs.substance_options(open_star(spark, sf_dir))


SUBSTANCE_OPTIONS_SQL = f"""
WITH {_OPTIONS}
SELECT *, row_number() OVER (ORDER BY label, substance)::INTEGER AS position FROM substance_options
"""


def code_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return indicator codes that have reportable emissions, with labels, in display order."""
    return catalogs.code_options(open_star(spark, sf_dir))


CODE_OPTIONS_SQL = f"""
WITH {_OPTIONS}
SELECT *, row_number() OVER (ORDER BY label, code)::INTEGER AS position
FROM code_options
WHERE EXISTS (SELECT * FROM code_labels)
"""


def label_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each selectable label to the single substance or code it resolves to."""
    return catalogs.label_lookup(open_star(spark, sf_dir))


LABEL_LOOKUP_SQL = f"""
WITH {_OPTIONS}
SELECT 'substance' AS kind, label, max(substance) AS selected_key, count(*)::INTEGER AS key_count
FROM substance_options
GROUP BY label
UNION ALL
SELECT 'code', label, max(code), count(*)::INTEGER FROM code_options GROUP BY label
"""


def default_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the default filters: first section, latest year, first regions and substances."""
    return catalogs.default_filter_values(open_star(spark, sf_dir))


DEFAULT_SELECTION_SQL = f"""
WITH {REPORT_VIEW}, {_OPTIONS}
SELECT *
FROM (
    SELECT 'section' AS parameter, min(section) AS choice FROM report_view
    UNION ALL SELECT 'year', max(year)::VARCHAR FROM report_view
    UNION ALL SELECT 'level', 'region'
    UNION ALL
    (SELECT DISTINCT 'regions', region FROM report_view ORDER BY region NULLS LAST LIMIT 3)
    UNION ALL
    SELECT 'substances', max(substance)
    FROM substance_options
    WHERE label IN (SELECT label FROM substance_options ORDER BY label, substance LIMIT 3)
    GROUP BY label
)
WHERE choice IS NOT NULL
"""
