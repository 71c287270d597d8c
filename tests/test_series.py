"""Tests for time series and concentration boundary cases that require exact sums."""

from airtally.operators import geography, series
from airtally.operators.scopes import StarScope
from tests.builders import make_fact, make_facts_df, make_star_schema
from tests.comparison import rows_of


def make_yearly_facts(*values, **fields):
    return [
        make_fact(year=year, value=value, **fields)
        for year, value in enumerate(values, start=2010)
    ]


def test_exactly_ten_times_median_is_not_an_outlier(spark):
    facts_df = make_facts_df(
        spark, make_yearly_facts(0.011, 0.010999, 0.11, 0.11, 0.11, 1.1, 1.100001)
    )
    assert rows_of(series.series_outliers(facts_df), "year", "direction") == [
        (2011, "low"),
        (2016, "high"),
    ]


def test_flat_trend_has_exactly_zero_slope(spark):
    facts = make_yearly_facts(0.1, 0.1, 0.1, substance="flat")
    facts += make_yearly_facts(0.1, 0.7, 0.3, 0.7, 0.1, substance="hill")
    star = make_star_schema(spark, facts, locations=[("01001", None, None, "North")])
    fits_df = series.regional_trend_fit(StarScope(star))
    assert rows_of(fits_df, "substance", "slope_t", "r_squared") == [
        ("flat", 0.0, None),
        ("hill", 0.0, 0.0),
    ]


def test_uniform_emissions_reach_50_and_90_percent_thresholds_exactly(spark):
    facts_df = make_facts_df(
        spark, [make_fact(oktmo_code=str(code), value=0.1) for code in range(30)]
    )
    concentration_df = geography.emission_concentration(facts_df)
    assert rows_of(concentration_df) == [("1", "0330", 2020, 30, 3.0, 0.1, 15, 27)]


def test_territory_counts_as_new_after_missing_year(spark):
    facts = [
        *make_yearly_facts(1.0, 2.0, 3.0),
        *(make_fact(oktmo_code="b", year=year) for year in (2010, 2012)),
    ]
    changes_df = series.like_for_like_change(make_facts_df(spark, facts))
    assert rows_of(
        changes_df, "year", "matched_count", "entered_t", "left_t", "change_pct"
    ) == [
        (2011, 1, 0.0, 1.0, 100.0),
        (2012, 1, 1.0, 0.0, 50.0),
    ]
