"""Queries that return estimates. They are tested for accuracy rather than against reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from airtally.models import forecast, peers, withheld
from airtally.operators import sketches
from airtally.sources.star_store import open_table
from airtally.sources.tables import read_table
from airtally.star import FACTS


def approx_territory_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of territories emitting each substance, per year and overall."""
    return sketches.approx_territory_counts(open_table(spark, sf_dir, FACTS))


def approx_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median and upper quantiles of measurement values per substance."""
    return sketches.approx_value_quantiles(open_table(spark, sf_dir, FACTS))


def forecast_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each series on its latest year, returning the forecast and actual values."""
    return forecast.backtest(open_table(spark, sf_dir, FACTS))


def forecast_next_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each active series for the next unreported year."""
    return forecast.forecast_next_year(open_table(spark, sf_dir, FACTS))


def territory_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster territories into eight peer groups by substance mix."""
    return peers.cluster_territories(open_table(spark, sf_dir, FACTS))


def estimate_withheld_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute each withheld measurement from other years of its series or from peers."""
    return withheld.estimate_withheld_values(
        read_table(spark, sf_dir, "emission_records")
    )


def withheld_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the withheld share of each substance's yearly total."""
    return withheld.compute_withheld_share(
        read_table(spark, sf_dir, "emission_records")
    )
