"""Peer groups: territories clustered by the mix of substances they emit."""

import logging
import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from airtally.functions.measures import GRAMS_PER_TONNE, exact_sum
from airtally.functions.predicates import all_not_null
from airtally.operators.joins import join_lookup
from airtally.operators.ranking import with_position
from airtally.operators.view import filter_reportable
from airtally.sources.scratch import materialize, release_materialized

log = logging.getLogger(__name__)

NUM_CLUSTERS = 8

_MAX_ITERATIONS = 100
# The centres have settled when none moves by more than this share of the profiles' spread.
_RELATIVE_TOLERANCE = 0.002
_MIN_TASKS = 4
_PROFILES_PER_TASK = 100_000


def build_territory_profiles(facts: DataFrame) -> DataFrame:
    """Each territory's `tonnes`, `top_substance` and `profile`, a sparse vector of shares as JSON.

    Shares are ratios of whole grams, so territories with the same mix get identical profiles.
    """
    own = col("own")
    located = filter_reportable(facts).where(all_not_null("oktmo_code"))
    sums = located.groupBy("oktmo_code", "substance").agg(
        exact_sum(col("value")).alias("own")
    )
    sums = materialize(sums, "mixes")
    numbers = materialize(
        with_position(sums.select("substance").distinct(), ["substance"]), "codes"
    )

    grams = own * int(GRAMS_PER_TONNE)
    entry = struct(
        (col("position") - 1).alias("index"), grams.cast("double").alias("grams")
    )
    vector = struct(
        lit(0).alias("type"),
        lit(numbers.count()).alias("size"),
        col("entries.index").alias("indices"),
        transform("entries.grams", lambda part: part / col("all_grams")).alias(
            "values"
        ),
    )
    profile = to_json(struct(vector.alias("features"))).alias("profile")
    profiles = (
        join_lookup(sums, numbers, ["substance"], "inner")
        .groupBy("oktmo_code")
        .agg(
            F.sum(own).cast("double").alias("tonnes"),
            min_by("substance", struct(-own, "substance")).alias("top_substance"),
            F.sum(grams).cast("double").alias("all_grams"),
            sort_array(collect_list(when(own > 0, entry))).alias("entries"),
        )
        .select("oktmo_code", "tonnes", "top_substance", profile)
    )
    profiles = materialize(profiles, "profiles")
    release_materialized(sums, numbers)
    return profiles


def cluster_territories(facts: DataFrame, group_count: int = NUM_CLUSTERS) -> DataFrame:
    """Split the territories into `group_count` non-empty groups by k-means on their profiles.

    There are fewer groups only if there are fewer distinct profiles. The result depends on the
    facts alone, not on how they are stored or on the size of the cluster.
    """
    territories = build_territory_profiles(facts)
    profiles = _with_features(
        territories.groupBy("profile").agg(count("*").alias("territories"))
    )
    profile_count = profiles.count()
    group_count = min(group_count, profile_count)
    if group_count < 2:
        grouped = territories.withColumn("cluster_id", lit(0))
    else:
        model = _fit_kmeans(profiles, profile_count, group_count)
        if model.summary.numIter >= _MAX_ITERATIONS:
            log.warning(
                "The groups had not settled after %d iterations", _MAX_ITERATIONS
            )
        grouped = model.transform(_with_features(territories))
        sizes = dict(enumerate(model.summary.clusterSizes))
        for cluster_id in range(group_count):
            if not sizes.get(cluster_id):
                grouped = fill_empty_cluster(grouped, cluster_id)
    return grouped.select("oktmo_code", "tonnes", "top_substance", "cluster_id")


def fill_empty_cluster(grouped: DataFrame, cluster_id: int) -> DataFrame:
    """Give a group that k-means left empty one outermost profile of a group that has several."""
    spans = grouped.groupBy("cluster_id").agg(
        F.min("profile").alias("lowest"), F.max("profile").alias("highest")
    )
    (outermost,) = spans.where("lowest != highest").agg(F.max("highest")).first()
    moved = when(col("profile") == lit(outermost), cluster_id)
    return grouped.withColumn("cluster_id", moved.otherwise(col("cluster_id")))


def _fit_kmeans(
    profiles: DataFrame, profile_count: int, group_count: int
) -> KMeansModel:
    (variances,) = profiles.agg(Summarizer.variance(col("features"))).first()
    # The seeded start samples each partition, so the layout must follow from the data alone.
    tasks = max(_MIN_TASKS, math.ceil(profile_count / _PROFILES_PER_TASK))
    return KMeans(
        k=group_count,
        seed=0,
        maxIter=_MAX_ITERATIONS,
        tol=_RELATIVE_TOLERANCE * math.sqrt(sum(variances)),
        weightCol="territories",
        predictionCol="cluster_id",
    ).fit(profiles.repartition(tasks, "profile").sortWithinPartitions("profile"))


def _with_features(rows: DataFrame) -> DataFrame:
    parsed = from_json("profile", StructType().add("features", VectorUDT()))
    return rows.withColumn("features", parsed["features"])
