"""Territory lineages: groups of codes that identify the same place across renames and mergers."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from airtally.functions.predicates import all_not_null
from airtally.operators.joins import join_lookup
from airtally.operators.partitioning import estimate_task_count
from airtally.operators.view import filter_series_facts
from airtally.schemas import PLACE_COLUMNS
from airtally.sources.scratch import materialize, release_materialized
from airtally.star import Star


def territory_lineage(locations_df: DataFrame) -> DataFrame:
    """Map each territory code to its lineage's smallest code and code count.

    Two codes are linked if all their place names are non-null and equal. A lineage is a connected
    component of the resulting graph.
    """
    coded_locations_df = locations_df.where(all_not_null("oktmo_code"))
    components_df = connected_components(_build_edges(coded_locations_df))
    lineages_df = components_df.groupBy("component").agg(
        F.min("node").alias("lineage_code"), F.count("*").alias("code_count")
    )
    linked_codes_df = join_lookup(components_df, lineages_df, ["component"], "inner")
    return (
        coded_locations_df.select("oktmo_code")
        .distinct()
        .join(
            linked_codes_df.withColumnRenamed("node", "oktmo_code"),
            "oktmo_code",
            "left",
        )
        .select(
            "oktmo_code",
            coalesce("lineage_code", "oktmo_code").alias("lineage_code"),
            coalesce("code_count", lit(1)).alias("code_count"),
        )
    )


def lineage_annual_totals(star: Star) -> DataFrame:
    """Sum yearly tonnes per lineage, so a territory's time series continues across code changes.

    `reporting_codes` is greater than 1 when several of the lineage's codes reported in that year.
    """
    group_keys = ["section", "substance", "year"]
    lineage_code = coalesce("lineage_code", "oktmo_code").alias("lineage_code")
    linked_codes_df = territory_lineage(star.locations).where(col("code_count") > 1)
    lineages_df = materialize(linked_codes_df.drop("code_count"), "lineages")
    # Aggregating barely reduces the row count, so both sums share one shuffle to small partitions.
    return (
        join_lookup(filter_series_facts(star.facts), lineages_df, ["oktmo_code"])
        .select(lineage_code, "oktmo_code", *group_keys, "value")
        .repartition(estimate_task_count(star.facts), "lineage_code", *group_keys)
        .groupBy("lineage_code", "oktmo_code", *group_keys)
        .agg(F.sum("value").alias("tonnes"))
        .groupBy("lineage_code", *group_keys)
        .agg(F.count("*").alias("reporting_codes"), F.sum("tonnes").alias("tonnes"))
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node to
    the node with the smallest hash among itself and its neighbours. The graph shrinks by a constant
    factor per iteration on average, so even a chain of n codes takes about log n iterations.
    """
    edges_df = materialize(edges_df, "links")
    mapping_dfs = []
    for iteration in count():
        mapping_df = materialize(_find_min_neighbours(edges_df, iteration), "merges")
        mapping_dfs.append(mapping_df)
        previous_df = edges_df
        edges_df = materialize(_contract_edges(edges_df, mapping_df), "links")
        release_materialized(previous_df)
        if edges_df.isEmpty():
            break
    release_materialized(edges_df)

    # Compose the mappings in reverse order, smallest first, so each is joined only once.
    labels_df = mapping_dfs.pop()
    for mapping_df in reversed(mapping_dfs):
        final_labels_df = labels_df.toDF("component", "final")
        resolved_df = join_lookup(mapping_df, final_labels_df, ["component"]).select(
            "node", coalesce("final", "component").alias("component")
        )
        previous_df = labels_df
        labels_df = materialize(resolved_df, "components")
        release_materialized(previous_df, mapping_df)
    return labels_df


def _build_edges(locations_df: DataFrame) -> DataFrame:
    """Link each code to the smallest code with the same names: n - 1 edges instead of all pairs."""
    named_locations_df = locations_df.where(all_not_null(*PLACE_COLUMNS))
    shared_names_df = (
        named_locations_df.groupBy(*PLACE_COLUMNS)
        .agg(F.min("oktmo_code").alias("a"), F.count("*").alias("rows"))
        .where(col("rows") > 1)
    )
    pairs_df = join_lookup(named_locations_df, shared_names_df, PLACE_COLUMNS, "inner")
    return pairs_df.select("a", col("oktmo_code").alias("b")).where("a != b")


def _find_min_neighbours(edges_df: DataFrame, iteration: int) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(iteration), endpoint).alias("rank"),
            col(endpoint).alias("node"),
        )

    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"),
        least(rank_by_hash("a"), rank_by_hash("b")).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = join_lookup(
            edges_df, mapping_df.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    endpoints = ("new_a", "new_b")
    contracted_df = edges_df.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    )
    return contracted_df.where("a != b").distinct()
