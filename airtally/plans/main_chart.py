"""Minimal pipeline from export files to the main chart: top-emitting regions by substance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airtally.operators.reports import top_locations_by_substance
from airtally.operators.scopes import StarScope
from airtally.operators.selection import REGION
from airtally.operators.view import filter_reportable
from airtally.plans.load import load_exports
from airtally.sources.star_store import open_star
from airtally.star import Star


def main_chart(star: Star) -> DataFrame:
    """Return the top regions for the first section and latest year, broken down by substance.

    The result is empty if no reportable fact has a year.
    """
    section, year = (
        filter_reportable(star.facts).agg(F.min("section"), F.max("year")).first()
    )
    scope = StarScope(star.with_facts_of(section=section, year=year))
    chart = top_locations_by_substance(scope, REGION)
    return chart.select(
        "section", lit(year).cast("int").alias("year"), *chart.columns[1:]
    )


def main_chart_from_exports(
    spark: SparkSession, input_path: str, target_path: str
) -> DataFrame:
    """Load export files into the warehouse at `target_path` and build the chart from its tables."""
    load_exports(spark, input_path, target_path, validate=False)
    return main_chart(open_star(spark, target_path))
