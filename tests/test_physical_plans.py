"""Tests for the physical plan properties that determine query scalability."""

import re
import uuid

import pytest
from pyspark.sql.functions import col

from airtally.operators.scopes import SUMMARY_KEYS, StarScope
from airtally.operators.selection import Selection
from airtally.queries import (
    audits,
    choices,
    estimates,
    inputs,
    loading,
    releases,
    reports,
    selections,
    territories,
    trends,
)
from airtally.sources.tables import read_table
from tests.builders import make_fact, write_source_folder

SINGLE_FACT_SCAN_QUERIES = [
    audits.orphan_keys,
    audits.region_totals_without_fanout,
    releases.release_diff,
    reports.detail_by_district,
    reports.enriched_view,
    reports.top_regions_by_substance,
    reports.year_over_year,
    selections.selected_rows,
    selections.selection_kpis,
    selections.trend_tally,
    territories.geography_rollup,
    territories.top_territories_per_region,
    trends.largest_regional_changes,
    trends.like_for_like_change,
    trends.series_outliers,
]


@pytest.fixture
def plan_of(setting, capsys):
    """Return a function that lists a DataFrame's physical plan lines, from root to scans."""
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.splitlines()

    return explain


@pytest.fixture
def rows_scanned(spark, setting):
    """Return a function that counts the Parquet rows scanned across all jobs of an action.

    Only scans whose path contains the given substring are counted.
    """
    setting("spark.sql.maxMetadataStringLength", 1000)
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def count_scanned_rows(action, path=""):
        job_description = uuid.uuid4().hex
        spark.sparkContext.setJobDescription(job_description)
        action()
        spark.sparkContext.setJobDescription(None)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        row_counts = {}
        for execution in as_java(
            store.executionsList(max(store.executionsCount() - 100, 0), 100)
        ):
            if execution.description() == job_description:
                metric_values = str(store.executionMetrics(execution.executionId()))
                for node in as_java(
                    store.planGraph(execution.executionId()).allNodes()
                ):
                    if node.name().startswith("Scan parquet") and path in node.desc():
                        metric_id = re.search(
                            r"number of output rows,(\d+)", str(node.metrics())
                        )[1]
                        match = re.search(rf"\b{metric_id} -> ([\d,]+)", metric_values)
                        row_counts[metric_id] = (
                            int(match[1].replace(",", "")) if match else 0
                        )
        return sum(row_counts.values())

    return count_scanned_rows


def find_plan_steps(plan, pattern):
    return [step for step in plan if re.search(pattern, step)]


@pytest.mark.parametrize(
    "query", SINGLE_FACT_SCAN_QUERIES, ids=lambda query: query.__name__
)
def test_scans_facts_once_without_python_udfs_or_cross_joins(
    spark, small_folder, either_join, plan_of, query
):
    plan = plan_of(query(spark, small_folder))
    assert len(find_plan_steps(plan, "FileScan.*stored_emissions")) == 1
    assert not find_plan_steps(
        plan, "Python|Pandas|Cartesian|NestedLoop|SinglePartition"
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (choices.facet_values, "stored_emissions"),
        (reports.enriched_view, "stored_emissions"),
        (reports.stats_by_code, "stored_emissions"),
        (reports.stats_by_substance, "stored_emissions"),
        (estimates.withheld_share, "emission_records"),
        (loading.dated_district_totals, "emission_records"),
    ],
)
def test_single_scan_across_jobs(
    spark, small_folder, either_join, rows_scanned, query, table
):
    scanned = rows_scanned(lambda: query(spark, small_folder).collect(), table)
    assert scanned == read_table(spark, small_folder, table).count()


def test_reports_scan_cells_only_for_rollups_details_and_statistics(
    spark, small_folder, rows_scanned
):
    saved_df = read_table(spark, small_folder, "report_selections")
    cells_df = (
        inputs.section_scope(spark, small_folder)
        .per_selection(saved_df)
        .sums(*SUMMARY_KEYS)
    )
    scanned = rows_scanned(
        lambda: selections.selection_reports(spark, small_folder), "-cells-"
    )
    assert cells_df.count() < scanned <= 4 * cells_df.count()


def test_view_filter_is_pushed_down_to_scan(spark, small_folder, either_join, plan_of):
    view_df = reports.enriched_view(spark, small_folder).where(
        "year = 2020 AND section = '1'"
    )
    (scan,) = find_plan_steps(plan_of(view_df), "FileScan.*stored_emissions")
    assert "EqualTo(year,2020)" in scan and "EqualTo(section,1)" in scan


def test_cleaning_avoids_shuffle_and_validates_each_field_once(
    spark, small_folder, plan_of
):
    plan = plan_of(inputs.read_clean_release(spark, small_folder))
    assert not find_plan_steps(plan, "Exchange")
    assert "".join(plan).count("RLIKE") == 2


def test_selection_prunes_partitions_and_pushes_down_filters(golden_star, plan_of):
    selection = Selection("1", [2020], regions=["North"], substances=["0330"])
    plan = plan_of(StarScope(golden_star, selection).totals("code"))
    (fact_scan,) = find_plan_steps(plan, "FileScan.*air_emissions")
    (location_scan,) = find_plan_steps(plan, "FileScan.*location_codes")
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2020", fact_scan)
    for predicate in (
        "EqualTo(section,1)",
        "EqualTo(substance,0330)",
        "GreaterThan(value,0.0)",
    ):
        assert predicate in fact_scan
    assert "EqualTo(region,North)" in location_scan
    assert location_scan.endswith("ReadSchema: struct<oktmo_code:string,region:string>")


def test_year_filter_prunes_partitions(golden_star, plan_of):
    (scan,) = find_plan_steps(
        plan_of(golden_star.facts.where(col("year") == 2019)), "FileScan"
    )
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ = 2019", scan)


def test_facts_are_aggregated_before_shuffle_join(
    spark, small_folder, no_broadcast, plan_of
):
    plan = plan_of(reports.region_totals(spark, small_folder))
    (scan,) = find_plan_steps(plan, "FileScan.*stored_emissions")
    steps_above_scan = find_plan_steps(
        plan[: plan.index(scan)], "Exchange|Join|Aggregate"
    )
    assert "partial_sum" in steps_above_scan[-1]
    assert not find_plan_steps(plan, "Broadcast")


def test_large_dimension_is_broadcast_when_required_subset_is_small(
    spark, setting, plan_of, tmp_path
):
    locations = [(f"{code:05d}", "Name", None, None) for code in range(20_000)]
    folder = write_source_folder(
        tmp_path,
        stored_emissions=[make_fact()],
        stored_locations=[*locations, ("01001", "New name", None, None)],
    )
    setting("spark.sql.autoBroadcastJoinThreshold", "10k")
    totals_df = reports.annual_substance_totals(spark, folder)
    assert find_plan_steps(plan_of(totals_df), r"BroadcastHashJoin \[oktmo_code")
    assert totals_df.first().tonnes == 2.0


@pytest.mark.parametrize(
    "query",
    [
        reports.top_districts,
        reports.top_district_names_by_substance,
        territories.top_territories_per_region,
    ],
    ids=lambda query: query.__name__,
)
def test_rankings_apply_group_limit_before_shuffle(spark, small_folder, plan_of, query):
    assert find_plan_steps(
        plan_of(query(spark, small_folder)), "WindowGroupLimit.*Partial"
    )
