"""Tests that compare sketches and models against exact results and held-out data."""

import bisect
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when, xxhash64

from airtally.models import forecast, peers, withheld
from airtally.operators.cleaning import clean_records
from airtally.operators.sketches import (
    QUANTILES,
    approx_territory_counts,
    approx_value_quantiles,
)
from airtally.queries import estimates
from airtally.queries.directory import QUERY_REGISTRY
from airtally.schemas import SERIES_KEY
from airtally.sources.tables import read_table, table_path
from tests.builders import (
    make_fact,
    make_facts_df,
    make_df,
    make_record,
    make_release_df,
)
from tests.comparison import assert_rows_equal, rows_of

SUPPRESSED_VALUE = "9999999999"
QUERIES = [
    query for query in QUERY_REGISTRY.values() if query.__module__ == estimates.__name__
]


@pytest.fixture(scope="module")
def facts(spark, sample_folder):
    return read_table(spark, sample_folder, "stored_emissions")


@pytest.fixture(scope="module")
def backtest(facts):
    return forecast.backtest(facts)


def read_positive_facts(folder):
    facts_pdf = pd.read_parquet(table_path(folder, "stored_emissions"))
    return facts_pdf[(facts_pdf.value > 0) & np.isfinite(facts_pdf.value)]


def mean_absolute_log_error(estimate, actual):
    return np.abs(np.log(estimate / actual)).mean()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_estimates_handle_edge_cases_and_empty_tables(
    spark, awkward_folder, empty_folder, query
):
    rows = query(spark, awkward_folder).collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert query(spark, empty_folder).collect() == []


def test_approx_territory_counts_are_within_tolerance_and_distinct_across_years(spark):
    codes_by_year = {2019: range(3), 2020: range(20_000), 2021: range(10_000, 30_000)}
    rows = [
        make_fact(year=year, oktmo_code=str(code))
        for year in codes_by_year
        for code in codes_by_year[year]
    ]
    excluded_rows = [
        make_fact(year=None),
        make_fact(oktmo_code=None),
        make_fact(value=0.0),
        make_fact(value=math.nan),
    ]
    counts = approx_territory_counts(
        make_facts_df(spark, rows + excluded_rows)
    ).collect()
    expected = {2019: 3, 2020: 20_000, 2021: 20_000}
    assert {row.year: row.row_count for row in counts} == expected | {None: 40_003}
    estimated = {row.year: row.territory_estimate for row in counts}
    assert estimated == pytest.approx(expected | {None: 30_000}, rel=0.05)


@pytest.mark.parametrize("size", [1, 2, 30_000])
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, size):
    rng = random.Random(size)
    values = [rng.lognormvariate(0, 3) for _ in range(size)]
    rows = [make_fact(value=value, year=None) for value in (*values, -1.0, math.inf)]
    (result,) = approx_value_quantiles(
        make_facts_df(spark, rows).repartition(7)
    ).collect()
    values.sort()
    assert (result.row_count, result.max_t) == (size, values[-1])
    for name, quantile in QUANTILES.items():
        rank = bisect.bisect_right(values, result[name])
        assert values[rank - 1] == result[name]
        assert abs(rank - quantile * size) <= 0.005 * size + 1


def test_backtest_covers_all_series_with_enough_history(backtest, sample_folder):
    totals = (
        read_positive_facts(sample_folder)
        .groupby([*SERIES_KEY, "year"])
        .value.sum()
        .unstack()
    )
    history = totals.iloc[:, :-1]
    actual = totals.iloc[:, -1]
    expected = pd.DataFrame(
        {"actual": actual, "last": history.ffill(axis=1).iloc[:, -1]}
    )
    expected = expected[actual.notna() & (history.count(axis=1) >= 3)].reset_index()
    assert_rows_equal(
        backtest.drop("year", "forecast_t"), expected.itertuples(index=False)
    )


def test_forecasts_outperform_last_value_baseline_on_held_out_year(backtest):
    pdf = backtest.toPandas()
    assert mean_absolute_log_error(
        pdf.forecast_t, pdf.actual_t
    ) < 0.9 * mean_absolute_log_error(pdf.last_t, pdf.actual_t)


def test_forecasts_are_independent_of_held_out_values_and_partitioning(facts, backtest):
    is_held_out = col("year") == backtest.first().year
    perturbed_df = facts.withColumn(
        "value", col("value") * when(is_held_out, 7).otherwise(1)
    )
    rerun_df = forecast.backtest(perturbed_df.repartition(5))
    assert rows_of(rerun_df.drop("actual_t")) == rows_of(backtest.drop("actual_t"))


def test_forecast_is_stable_when_one_series_is_added(spark):
    def run_backtest(series_count):
        growth_series = [(2016 + step, 10 * 1.15**step) for step in range(8)]
        rows = [
            make_fact(oktmo_code=str(n), year=y, value=v)
            for n in range(series_count)
            for y, v in growth_series
        ]
        return forecast.backtest(make_facts_df(spark, rows)).first()

    baseline = run_backtest(99)
    with_extra_series = run_backtest(100)
    assert baseline.forecast_t == pytest.approx(with_extra_series.forecast_t, rel=0.001)
    assert baseline.forecast_t == pytest.approx(baseline.actual_t, rel=0.01)


def test_next_year_forecast_covers_active_series_and_is_robust_to_unit_errors(spark):
    series_with_unit_error = {2018: 2.0, 2019: 2.0, 2020: 2.0, 2021: 2000.0}
    rows = [
        make_fact(year=year, value=value)
        for year, value in series_with_unit_error.items()
    ]
    rows += [make_fact(year=year, oktmo_code="closed") for year in (2018, 2019, 2020)]
    (result,) = forecast.forecast_next_year(make_facts_df(spark, rows)).collect()
    assert (result.oktmo_code, result.year, result.last_t) == ("01001", 2022, 2000.0)
    assert 2.0 < result.forecast_t < 4.0


def test_territories_are_assigned_to_nearest_centroid(facts, sample_folder):
    tonnes = (
        read_positive_facts(sample_folder)
        .groupby(["oktmo_code", "substance"])
        .value.sum()
    )
    tonnes = tonnes.unstack(fill_value=0.0)
    profiles = tonnes.div(tonnes.sum(axis=1), axis=0)
    assignments = (
        peers.cluster_territories(facts).toPandas().set_index("oktmo_code").sort_index()
    )

    centroids = profiles.groupby(assignments.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == assignments.cluster_id).mean() >= 0.98
    assert assignments.top_substance.equals(tonnes.round(6).idxmax(axis=1))
    assert np.allclose(assignments.tonnes, tonnes.sum(axis=1))


def test_clusters_are_independent_of_partitioning(facts, setting):
    expected = rows_of(peers.cluster_territories(facts))
    setting("spark.sql.shuffle.partitions", 3)
    assert rows_of(peers.cluster_territories(facts.repartition(5))) == expected


@pytest.mark.parametrize("distinct_profiles", [1, 3, 9])
def test_identical_profiles_share_cluster_and_no_cluster_is_empty(
    spark, distinct_profiles
):
    rows = [
        make_fact(
            oktmo_code=f"{profile_id}/{scale}",
            substance=substance,
            value=weight * scale,
        )
        for profile_id in range(distinct_profiles)
        for scale in (0.1, 0.3, 7.0)
        for substance, weight in (("a", 1), ("b", 10**profile_id))
    ]
    assignments = rows_of(
        peers.cluster_territories(make_facts_df(spark, rows)),
        "oktmo_code",
        "cluster_id",
    )
    assert (
        len({(code[0], cluster_id) for code, cluster_id in assignments})
        == distinct_profiles
    )
    assert {cluster_id for _, cluster_id in assignments} == set(
        range(min(distinct_profiles, 8))
    )


def test_empty_cluster_is_filled_from_cluster_with_multiple_profiles(spark):
    rows = [([1.0, 0.0], 0), ([0.1, 0.9], 1), ([0.2, 0.8], 1), ([0.2, 0.8], 1)]
    reassigned_df = peers.fill_empty_cluster(
        make_df(spark, rows, "profile array<double>, cluster_id int"), 2
    )
    assert [cluster_id for _, cluster_id in rows_of(reassigned_df)] == [1, 2, 2, 0]


def test_withheld_value_is_imputed_from_most_specific_available_basis(spark):
    raw_df = make_release_df(
        spark,
        make_record(value=SUPPRESSED_VALUE),
        make_record(value=SUPPRESSED_VALUE, oktmo_code=None),
        make_record(value=SUPPRESSED_VALUE, oktmo_code="new", region="East"),
        make_record(value=SUPPRESSED_VALUE, substance="rare"),
        make_record(value=SUPPRESSED_VALUE, section="silent"),
        make_record(value=SUPPRESSED_VALUE, substance="CD"),
        make_record(value="4", year="2019"),
        make_record(value="9000", year="2021", unit="КГ"),
        make_record(value="48", oktmo_code="far", region="South"),
        make_record(value="0", year="2018"),
    )
    imputed_df = withheld.estimate_withheld_values(raw_df)
    assert_rows_equal(
        imputed_df.select("record_no", "estimate_t", "basis", "basis_figures"),
        [
            (1, 6.0, "own_series", 2),
            (2, 6.0, "regional_peers", 2),
            (3, 12.0, "national_peers", 3),
            (4, 12.0, "section_peers", 3),
            (5, None, None, 0),
        ],
    )


def test_computes_withheld_share_of_yearly_total(spark):
    raw_df = make_release_df(
        spark,
        make_record(value="5", year="2019"),
        make_record(value=SUPPRESSED_VALUE),
        make_record(value="15", code="2"),
    )
    expected = [
        ("1", "0330", 2019, 0, 5.0, 0.0, 0.0),
        ("1", "0330", 2020, 1, 15.0, 5.0, 0.25),
    ]
    assert_rows_equal(withheld.compute_withheld_share(raw_df), expected)


def test_imputation_recovers_masked_values(spark, sample_folder):
    raw_df = read_table(spark, sample_folder, "emission_records")
    is_masked = xxhash64("record_no") % 20 == 0
    ground_truth_df = clean_records(raw_df).where(
        is_masked & (col("value") > 0) & (col("unit") != "кг")
    )
    masked_df = raw_df.withColumn(
        "value", when(is_masked, SUPPRESSED_VALUE).otherwise(col("value"))
    )
    imputed_df = withheld.estimate_withheld_values(masked_df).select(
        "record_no", "estimate_t"
    )
    pdf = ground_truth_df.join(imputed_df, "record_no").toPandas()

    substance_median = pdf.groupby(["section", "code", "substance"]).value.transform(
        "median"
    )
    assert len(pdf) == ground_truth_df.count() > 1000
    assert mean_absolute_log_error(
        pdf.estimate_t, pdf.value
    ) < 0.5 * mean_absolute_log_error(substance_median, pdf.value)
    assert pdf.estimate_t.sum() == pytest.approx(pdf.value.sum(), rel=0.1)
