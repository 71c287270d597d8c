"""Tests for the skew-handling operators that spread hot keys and large groups across tasks."""

import random
import statistics
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit, rand, sha2, spark_partition_id

from airtally.operators.dimensions import without_fanout
from airtally.operators.joins import fits_broadcast, join_lookup
from airtally.operators.ranking import find_threshold_crossings
from airtally.operators.view import join_dimensions
from airtally.streaming.region_totals import start_region_totals
from airtally.streaming.runner import read_record_stream
from airtally.streaming.running_totals import RunningTotals
from tests.builders import make_fact, make_df, make_record, make_star_schema
from tests.comparison import rows_of


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows: a third with one hot key, a third null, and a third across 500 keys."""
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END").alias("key")
    return spark.range(30_000, numPartitions=50).select(key)


@pytest.fixture
def lookup(spark):
    rows = [(7, "again"), *((key, "once") for key in range(400))]
    return make_df(spark, rows, "key long, name string")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_shuffled_lookup_join_matches_plain_join(no_broadcast, skewed, lookup, how):
    assert rows_of(join_lookup(skewed, lookup, ["key"], how)) == rows_of(
        skewed.join(lookup, "key", how)
    )


@pytest.fixture
def small_partitions(no_broadcast, setting):
    """Lower the AQE partition size and skew thresholds to suit the test data."""
    for name in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        setting(f"spark.sql.adaptive.{name}", "1k")
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.shuffle.partitions", 40)


def get_largest_partition_fraction(df):
    """Return the fraction of rows in the largest partition.

    All columns are selected so that none are pruned from the shuffle.
    """
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_join_to_aggregate_distributes_hot_and_null_keys(
    small_partitions, skewed, lookup
):
    df = skewed.withColumn("payload", sha2(rand(0).cast("string"), 256))
    assert (
        get_largest_partition_fraction(
            join_lookup(df, lookup.groupBy("key").count(), ["key"])
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "prepare", [lambda star: star, without_fanout], ids=["as is", "once"]
)
def test_view_distributes_hot_territory_key(spark, small_partitions, skewed, prepare):
    columns = {name: lit(value) for name, value in make_fact().items()}
    columns |= {"oktmo_code": col("key").cast("string"), "value": rand(0) + 1}
    columns["section"] = sha2(rand(1).cast("string"), 256)
    star = make_star_schema(
        spark, locations=[(str(code), "A", "B", "C") for code in range(500)]
    )
    star = replace(star, facts=skewed.withColumns(columns).drop("key"))
    assert get_largest_partition_fraction(join_dimensions(prepare(star))) < 0.1


def test_stream_distributes_hot_territory_key(
    spark, small_partitions, skewed, warehouse, tmp_path, monkeypatch
):
    columns = {name: lit(value) for name, value in make_record().items()}
    columns["oktmo_code"] = col("key").cast("string")
    columns["section"] = sha2(rand(1).cast("string"), 256)
    records_df = skewed.withColumns(columns).drop("key")
    input_dir = str(tmp_path / "inbox")
    records_df.write.parquet(input_dir)
    star = make_star_schema(
        spark, locations=[(str(code), "A", "B", "C") for code in range(500)]
    )
    partition_fractions = []

    def record_partition_fraction(totals, batch_df, batch_id):
        partition_fractions.append(get_largest_partition_fraction(batch_df))

    monkeypatch.setattr(RunningTotals, "add", record_partition_fraction)
    stream = read_record_stream(spark, input_dir, records_df.schema)
    start_region_totals(stream, star.locations, warehouse).awaitTermination()
    assert max(partition_fractions) < 0.1


def test_fits_broadcast_respects_session_threshold(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1000))


def test_histogram_medians_are_exact(spark, either_join):
    rng = random.Random(0)
    groups = {
        "single": [5],
        "far apart": [0, 10**15],
        "mostly equal": [0] * 500 + [3] * 501,
        "in one bucket": [10**9 + rng.randrange(1000) for _ in range(400)],
        "spread": [int(rng.lognormvariate(8, 3)) for _ in range(2001)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    spans_median = expr(
        "2 * rows_before <= group_rows AND 2 * rows_through >= group_rows"
    )
    crossings_df = find_threshold_crossings(
        make_df(spark, rows, "name string, x long"), ["name"], "x", spans_median
    )
    medians = dict(crossings_df.groupBy("name").avg("x").collect())
    assert medians == {
        name: statistics.median(values) for name, values in groups.items()
    }
