"""Report queries for the saved selections and the default selection."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from airtally.functions.measures import to_kilotonnes
from airtally.operators import reports
from airtally.operators.display import DISPLAY_ORDER
from airtally.operators.selection import (
    DISTRICT,
    REGION,
    lists_several_years,
    join_selections,
)
from airtally.operators.view import join_dimensions
from airtally.plans.export import export_reports, read_exported_table
from airtally.plans.report import (
    write_default_report,
    write_reports,
    write_stored_reports,
)
from airtally.plans.stored_view import StoredView
from airtally.queries.choices import DEFAULT_SELECTION_SQL
from airtally.queries.inputs import get_output_warehouse, section_scope
from airtally.queries.reports import changes_sql, detail_sql
from airtally.queries.sql_parts import (
    REPORT_VIEW,
    SELECTED,
    SUBSTANCE_LABELS,
    round_half_even_sql,
)
from airtally.session import run_concurrently
from airtally.sources.scratch import create_scratch_folder
from airtally.sources.star_store import open_star
from airtally.sources.tables import empty_table, read_table
from airtally.sources.warehouse import Warehouse


def selected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the view rows that match each saved selection."""
    view_df = join_dimensions(open_star(spark, sf_dir))
    matched_df = join_selections(
        view_df, read_table(spark, sf_dir, "report_selections")
    )
    return matched_df.select("selection_id", *view_df.columns)


SELECTED_ROWS_SQL = f"""
WITH {REPORT_VIEW}, {SELECTED}
SELECT selection_id, section, code, substance, value, oktmo_code, year,
       indicator, region, municipal_district, municipal_formation
FROM selected
"""


def selection_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each selection's KPIs: total, mean per location, location count and year count."""
    selections_df = read_table(spark, sf_dir, "report_selections")
    return reports.headline_figures(
        section_scope(spark, sf_dir).per_selection(selections_df)
    )


SELECTION_KPIS_SQL = f"""
WITH {REPORT_VIEW}, {SELECTED},
per_location AS (
    SELECT selection_id, if(by_region, region, municipal_district) AS place, sum(value) AS tonnes
    FROM selected
    WHERE place IS NOT NULL
    GROUP BY ALL
)
SELECT selection_id, total_kt, mean_kt, coalesce(location_count, 0) AS location_count, year_count,
       format('{{:,.1f}}', total_kt) || ' тыс. тонн' AS total_text,
       format('{{:,.1f}}', mean_kt) || ' тыс. тонн' AS mean_text
FROM (
    SELECT selection_id, sum(value) / 1000 AS total_kt, count(DISTINCT year) AS year_count
    FROM selected GROUP BY ALL
)
LEFT JOIN (
    SELECT selection_id, avg(tonnes) / 1000 AS mean_kt, count(*) AS location_count
    FROM per_location GROUP BY ALL
) USING (selection_id)
"""


def trend_tally(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count positive, negative and zero year-over-year changes for each multi-year selection."""
    selections_df = read_table(spark, sf_dir, "report_selections").where(
        lists_several_years()
    )
    return reports.trend_tally(
        section_scope(spark, sf_dir).per_selection(selections_df)
    )


_CHANGES = changes_sql("(SELECT * FROM selected WHERE several_years)", "selection_id")

TREND_TALLY_SQL = f"""
WITH {REPORT_VIEW}, {SELECTED}
SELECT selection_id,
       count(*) FILTER (shown > 0) AS growth_count,
       count(*) FILTER (shown < 0) AS decline_count,
       count(*) FILTER (shown = 0) AS unchanged_count
FROM (SELECT *, {round_half_even_sql("change", 1)} AS shown FROM ({_CHANGES}))
GROUP BY selection_id
"""


def selection_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the full report for every saved selection and list the output tables."""
    star = open_star(spark, sf_dir)
    selections_df = read_table(spark, sf_dir, "report_selections")
    return write_reports(
        star, selections_df, Warehouse.in_scratch(spark, "reports")
    ).contents()


def _delivered_table_sql(
    table_name: str, condition: str, table: str, join_type: str = "LEFT JOIN"
) -> str:
    return f"""
SELECT selection_id, '{table_name}' AS result, count(t.selection_id) AS row_count,
       sum(t.tonnes)::DOUBLE AS tonnes
FROM (SELECT DISTINCT selection_id FROM selected WHERE {condition})
{join_type} ({table}) t USING (selection_id)
GROUP BY selection_id
"""


def _breakdown_sql(*keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""
    SELECT selection_id, {", ".join(keys)}, sum(exact) AS tonnes
    FROM selected WHERE {keys_not_null} GROUP BY selection_id, {", ".join(keys)}"""


def _top_n_sql(count: int, *keys: str) -> str:
    window_spec = (
        f"PARTITION BY selection_id ORDER BY sum(exact) DESC, {', '.join(keys)}"
    )
    return (
        f"{_breakdown_sql(*keys)} QUALIFY row_number() OVER ({window_spec}) <= {count}"
    )


def _top_by_substance_sql(level: str) -> str:
    return f"""
    SELECT * FROM ({_breakdown_sql(level, "substance_display")})
    SEMI JOIN ({_top_n_sql(15, level)}) USING (selection_id, {level})"""


def _statistics_sql(key: str) -> str:
    total_expr = round_half_even_sql("sum(tonnes::DECIMAL(28, 2))", 1)
    return (
        f"SELECT selection_id, {key}, {total_expr} AS tonnes FROM details GROUP BY ALL"
    )


def _distinct_selections_sql(rows: str) -> str:
    return f"SELECT DISTINCT selection_id, NULL::DOUBLE AS tonnes FROM {rows}"


_REPORT_PARTS = f"""
{REPORT_VIEW}, {SELECTED},
changes AS (SELECT *, {round_half_even_sql("total", 1)} AS tonnes FROM ({_CHANGES})),
details AS (
    {detail_sql("(SELECT * FROM selected WHERE by_region)", "selection_id", "region")}
    UNION ALL BY NAME
    {detail_sql("(SELECT * FROM selected WHERE NOT by_region)", "selection_id", "region", DISTRICT)}
)
"""

SELECTION_REPORTS_SQL = f"WITH {_REPORT_PARTS}" + "UNION ALL".join(
    [
        _delivered_table_sql(
            "selection_kpis", "true", _distinct_selections_sql("selected")
        ),
        _delivered_table_sql("region_totals", "by_region", _breakdown_sql("region")),
        _delivered_table_sql("detail_by_region", "by_region", "FROM details"),
        _delivered_table_sql(
            "top_districts", "NOT by_region", _top_n_sql(20, "region", DISTRICT)
        ),
        _delivered_table_sql("detail_by_district", "NOT by_region", "FROM details"),
        _delivered_table_sql(
            "top_regions_by_substance",
            "by_region AND NOT several_years",
            _top_by_substance_sql("region"),
        ),
        _delivered_table_sql(
            "top_district_names_by_substance",
            "NOT by_region AND NOT several_years",
            _top_by_substance_sql(DISTRICT),
        ),
        _delivered_table_sql(
            "annual_series_by_substance",
            "several_years",
            _breakdown_sql("year", "substance_display"),
        ),
        _delivered_table_sql("year_over_year", "several_years", "FROM changes", "JOIN"),
        _delivered_table_sql(
            "trend_tally", "several_years", _distinct_selections_sql("changes"), "JOIN"
        ),
        _delivered_table_sql(
            "totals_by_code", "with_codes", _breakdown_sql("code", "indicator")
        ),
        _delivered_table_sql(
            "annual_series_by_code",
            "with_codes AND several_years",
            _breakdown_sql("year", "code", "indicator"),
        ),
        _delivered_table_sql(
            "stats_by_substance", "true", _statistics_sql("substance_display"), "JOIN"
        ),
        _delivered_table_sql(
            "stats_by_code", "with_codes", _statistics_sql("code"), "JOIN"
        ),
    ]
)


def reports_from_stored_view(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize the view in the warehouse folder `target` and build all reports from it alone.

    Returns each selection's main chart data. The other report tables are stored alongside the view.
    """
    warehouse = get_output_warehouse(spark, target, "view")
    StoredView(sf_dir, warehouse).refresh()
    run = write_stored_reports(
        warehouse, read_table(spark, sf_dir, "report_selections")
    )
    return reports.main_charts(run.scope)


REPORTS_FROM_STORED_VIEW_SQL = f"""
WITH {REPORT_VIEW}, {SELECTED},
charted AS (
    SELECT selection_id, substance_display, exact,
           CASE WHEN several_years THEN 'year' WHEN by_region THEN 'region'
                ELSE 'municipal_district' END AS axis,
           CASE WHEN several_years THEN year::VARCHAR WHEN by_region THEN region
                ELSE municipal_district END AS axis_value,
           (sum(exact) OVER (PARTITION BY selection_id))::DOUBLE / 1000 AS total_kt
    FROM selected
),
shown AS (
    SELECT selection_id, axis_value FROM charted WHERE axis_value IS NOT NULL
    GROUP BY selection_id, axis, axis_value
    QUALIFY axis = 'year'
         OR row_number() OVER (PARTITION BY selection_id ORDER BY sum(exact) DESC, axis_value) <= 15
)
SELECT selection_id, axis, axis_value, substance_display, sum(exact)::DOUBLE AS tonnes, total_kt
FROM charted JOIN shown USING (selection_id, axis_value)
GROUP BY ALL
"""

# Columns concatenated into `row_name` for each table in the export listing.
_ROW_NAMES = {
    "region_totals": (REGION,),
    "top_districts": (REGION, DISTRICT),
    "totals_by_code": ("code", "indicator"),
    "detail_by_region": DISPLAY_ORDER["detail_by_region"],
    "detail_by_district": DISPLAY_ORDER["detail_by_district"],
    "year_over_year": ("substance", "label", "year"),
    "stats_by_substance": ("substance_display",),
    "stats_by_code": ("code",),
}
_LISTING = (
    "selection_id long, result string, position long, row_name string, tonnes double,"
    " change_text string"
)


def export_report_tables(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each saved selection's report to files and read the main tables back as a listing."""
    folder = folder or create_scratch_folder(spark, "delivery")
    selections_df = read_table(spark, sf_dir, "report_selections")
    run = export_reports(open_star(spark, sf_dir), selections_df, folder)

    def read_listing(table_name: str) -> DataFrame:
        exported_df = read_exported_table(run, folder, table_name)
        return exported_df.select(
            "selection_id",
            lit(table_name),
            "line_position",
            concat_ws(
                " | ",
                *(col(column).cast("string") for column in _ROW_NAMES[table_name]),
            ),
            "tonnes" if "tonnes" in exported_df.columns else "sum_t",
            "change_pct" if "change_pct" in exported_df.columns else lit(None),
        )

    listing_dfs = run_concurrently(
        spark, read_listing, [t.name for t in run.tables if t.name in _ROW_NAMES]
    )
    return reduce(
        DataFrame.union, listing_dfs, empty_table(spark, StructType.fromDDL(_LISTING))
    )


def _exported_table_sql(
    table_name: str,
    condition: str,
    table: str,
    order_prefix: str = "",
    change: str = "NULL",
) -> str:
    name_columns = ", ".join(_ROW_NAMES[table_name])
    return f"""
SELECT selection_id, '{table_name}' AS result,
       row_number() OVER (PARTITION BY selection_id ORDER BY {order_prefix} {name_columns}) AS position,
       concat_ws(' | ', {name_columns}) AS row_name, tonnes::DOUBLE AS tonnes,
       {change}::VARCHAR AS change_text
FROM ({table}) SEMI JOIN (FROM selected WHERE {condition}) USING (selection_id)
"""


_LABELLED_CHANGES = """
    SELECT changes.*, coalesce(label, substance) AS label
    FROM changes LEFT JOIN substance_labels USING (substance)"""
_SIGNED_CHANGE = f"printf('%+.1f%%', {round_half_even_sql('change', 1)})"

EXPORT_REPORT_TABLES_SQL = (
    f"WITH {SUBSTANCE_LABELS}, {_REPORT_PARTS}"
    + "UNION ALL".join(
        [
            _exported_table_sql(
                "region_totals", "by_region", _breakdown_sql(REGION), "tonnes,"
            ),
            _exported_table_sql(
                "top_districts",
                "NOT by_region",
                _top_n_sql(20, REGION, DISTRICT),
                "-tonnes,",
            ),
            _exported_table_sql(
                "totals_by_code",
                "with_codes",
                _breakdown_sql("code", "indicator"),
                "-tonnes,",
            ),
            _exported_table_sql("detail_by_region", "by_region", "FROM details"),
            _exported_table_sql("detail_by_district", "NOT by_region", "FROM details"),
            _exported_table_sql(
                "year_over_year", "true", _LABELLED_CHANGES, change=_SIGNED_CHANGE
            ),
            _exported_table_sql(
                "stats_by_substance", "true", _statistics_sql("substance_display")
            ),
            _exported_table_sql("stats_by_code", "with_codes", _statistics_sql("code")),
        ]
    )
)


def default_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the report for the default selection and return its main chart data."""
    star = open_star(spark, sf_dir)
    selection, run = write_default_report(star, Warehouse.in_scratch(spark, "report"))
    selection_window = Window.partitionBy("selection_id")
    return run.scope.totals("region", "substance_display").select(
        lit(selection.section).cast("string").alias("section"),
        lit(max(selection.years, default=None)).cast("int").alias("year"),
        "region",
        "substance_display",
        "tonnes",
        F.sum("tonnes")
        .over(Window.partitionBy("selection_id", "region"))
        .alias("region_tonnes"),
        to_kilotonnes(F.sum("tonnes").over(selection_window)).alias("total_kt"),
    )


DEFAULT_REPORT_SQL = f"""
WITH {REPORT_VIEW},
defaults AS (
    SELECT min(choice) FILTER (parameter = 'section') AS section,
           (min(choice) FILTER (parameter = 'year'))::INTEGER AS year,
           list(choice) FILTER (parameter = 'regions') AS regions,
           list(choice) FILTER (parameter = 'substances') AS substances
    FROM ({DEFAULT_SELECTION_SQL})
)
SELECT d.section, d.year, region, substance_display, sum(value) AS tonnes,
       sum(sum(value)) OVER (PARTITION BY region) AS region_tonnes,
       sum(sum(value)) OVER () / 1000 AS total_kt
FROM report_view v JOIN defaults d ON d.section IN ('', v.section)
WHERE (d.year IS NULL OR v.year = d.year)
  AND (d.regions IS NULL OR list_contains(d.regions, v.region))
  AND list_contains(d.substances, v.substance)
GROUP BY d.section, d.year, region, substance_display
"""
