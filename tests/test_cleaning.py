"""Tests for cleaning rules and dimensions built from clean records. Invalid values are synthetic."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Observation

from airtally.operators import dimensions
from airtally.operators.census import Census
from airtally.operators.cleaning import clean_records, rejected_records
from airtally.sources.tables import read_table
from tests.builders import make_record, make_release_df
from tests.comparison import rows_of


def test_rejection_reason_is_first_failed_rule(spark):
    raw_df = make_release_df(
        spark,
        make_record(code=None, value="junk", substance="CD"),
        make_record(value="junk", substance="CD"),
        make_record(value=""),
        make_record(value="9,999999999E9", substance="CD"),
        make_record(substance="ND"),
    )
    assert [
        reason for _, reason in rows_of(rejected_records(raw_df), "record_no", "reason")
    ] == [
        "missing_required",
        "bad_value",
        "bad_value",
        "sentinel",
        "excluded_substance",
    ]


def test_keeps_zeros_negatives_invalid_years_and_inexact_exclusion_matches(spark):
    raw_df = make_release_df(
        spark,
        make_record(value="0", year="junk", substance="cd"),
        make_record(value="-1,5", year="2020.0", substance="ND ", section=""),
    )
    assert rows_of(clean_records(raw_df), "year", "value") == [
        (None, 0.0),
        (2020, -1.5),
    ]


def test_strict_mode_raises_on_unparseable_value(spark):
    raw_df = make_release_df(
        spark, make_record(), make_record(value="1 234,5", substance="CD")
    )
    with pytest.raises(SparkRuntimeException, match="1 234,5"):
        clean_records(raw_df, strict=True).count()


def test_strict_mode_ignores_unparseable_values_in_incomplete_records(spark):
    raw_df = make_release_df(
        spark, make_record(), make_record(value="junk", section=None)
    )
    assert clean_records(raw_df, strict=True).count() == 1


def test_reports_row_counts_before_and_after_filtering(spark):
    raw_df = make_release_df(
        spark,
        make_record(),
        make_record(value=None),
        make_record(value="x"),
        make_record(substance="CD"),
    )
    observation = Observation()
    clean_records(raw_df, report=observation).collect()
    assert observation.get == {
        "raw_rows": 4,
        "complete_rows": 3,
        "bad_value_rows": 1,
        "clean_rows": 1,
    }


def test_every_record_is_either_clean_or_rejected(spark, awkward_folder):
    raw_df = read_table(spark, awkward_folder, "emission_records")
    combined_rows = rows_of(clean_records(raw_df), "record_no") + rows_of(
        rejected_records(raw_df), "record_no"
    )
    assert sorted(combined_rows) == rows_of(raw_df, "record_no")


@pytest.mark.parametrize("partitions", [1, 5])
def test_substance_name_comes_from_first_clean_record_even_if_null(spark, partitions):
    raw_df = make_release_df(
        spark,
        make_record(record_no=2**40, source_type="Late"),
        make_record(record_no=7, source_type=None),
        make_record(record_no=1, source_type="Dropped", value=None),
    )
    clean_df = clean_records(raw_df.repartition(partitions))
    assert rows_of(dimensions.build_substance_dimension(clean_df, ["record_no"])) == [
        ("0330", None)
    ]


def test_single_pass_census_matches_separately_built_dimensions(spark, awkward_folder):
    raw_df = read_table(spark, awkward_folder, "emission_records")
    order_columns = ["record_no"]
    census = Census.take(raw_df, order_columns)
    clean_df = clean_records(raw_df)
    assert rows_of(census.indicators()) == rows_of(
        dimensions.build_indicator_dimension(clean_df)
    )
    assert rows_of(census.substances()) == rows_of(
        dimensions.build_substance_dimension(clean_df, order_columns)
    )
    assert rows_of(census.locations()) == rows_of(
        dimensions.build_location_dimension(clean_df)
    )
    assert census.outcomes().total() == raw_df.count()
