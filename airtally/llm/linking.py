"""Cluster similar texts with LSH banding, without materializing all pairs in a bucket.

Clustering needs only connectivity, not every edge. Group members are therefore compared within
tasks, already connected pairs are skipped, and only a spanning forest is emitted. The same routine
runs twice: on the sketches in each LSH bucket to find candidate groups, then on the full texts of
each candidate group to find the clusters.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from airtally.llm.arrays import (
    counts_to_offsets,
    count_pairs,
    to_list_array,
    mix64,
    counts_to_run_ids,
    concat_ranges,
    find_run_starts,
    sum_runs,
)
from airtally.llm.components import connected_components
from airtally.llm.runtime import Columns, map_stream
from airtally.llm.storage import store, store_aggregate
from airtally.llm.words import ShingleSets, shingle_sets
from airtally.sources.scratch import release_materialized

# Returns a match mask for pairs of row indices. Each call has at most one left row per tile.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a pair predicate for a batch, given each row's tile index.
PairPredicateFactory = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]

# Each member has a load of 1. A text adds 1 for every SHINGLES_PER_LOAD shingles.
BLOCK_LOAD = 400
SHINGLES_PER_LOAD = 1000
NUM_PROBES = 24


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sketches collide if all `rows` values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, sketch_size: int, threshold: float, miss_rate: float) -> "Banding":
        """Return the most selective banding that meets `miss_rate` for pairs at `threshold`."""
        if not 0 < threshold <= 1:
            raise ValueError(
                f"A similarity threshold lies above 0 and up to 1, not at {threshold}"
            )
        for rows in range(sketch_size, 0, -1):
            for bands in range(1, sketch_size // rows + 1):
                if (1 - threshold**rows) ** bands <= miss_rate:
                    return cls(bands, rows)
        raise ValueError(
            f"{sketch_size} values cannot find similarity {threshold} that reliably"
        )

    def keys(self, sketches: np.ndarray) -> pa.Array:
        """Return the list of bucket keys for each sketch, one per band."""
        banded = sketches[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        keys = mix64(np.arange(1, self.bands + 1))
        for row in range(self.rows):
            keys = mix64(keys + banded[:, :, row])
        return to_list_array(keys.view(np.int64))


def deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the row with the smallest `doc_id` per `fingerprint` and assign it a `node` id.

    Duplicates are combined before the shuffle, so a huge group costs no more than a single text.
    """
    other_columns = [
        name for name in sketches.columns if name not in ("fingerprint", "doc_id")
    ]
    deduplicated = sketches.groupBy("fingerprint").agg(
        F.min(struct("doc_id", *other_columns)).alias("first")
    )
    node_id = monotonically_increasing_id().alias("node")
    return store_aggregate(
        deduplicated.select("fingerprint", "first.*", node_id), "distinct-sets"
    )


def find_candidate_groups(
    nodes: DataFrame, threshold: float, prefilter: PairPredicateFactory, block_load: int
) -> DataFrame:
    """Return the nodes that share an LSH bucket and pass the prefilter, each with its `group`.

    `nodes` has `node`, `size`, `sketch` and `bands`; the last two are dropped from the result.
    """
    # A set of n shingles has a Jaccard similarity of at most n / (n + 1) with any other set.
    can_reach_threshold = col("size") / (col("size") + 1) >= math.nextafter(
        threshold, 0
    )
    buckets = nodes.where(can_reach_threshold).select(
        explode("bands").alias("group"),
        "node",
        lit(1).alias("load"),
        lit(0).alias("crowds"),
    )
    groups = link_within_groups(
        buckets, nodes.select("node", "size", "sketch"), prefilter, block_load
    )
    candidates = nodes.drop("sketch", "bands").join(groups, "node")
    return store(candidates.withColumnRenamed("component", "group"), "candidates")


def find_cluster_representatives(
    candidates: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    block_load: int,
) -> DataFrame:
    """Cluster candidates by the exact Jaccard similarity of their `texts` (`node`, `text`).

    Returns each clustered candidate's `fingerprint` and `owner`, the cluster's smallest `doc_id`.
    """
    load = 1 + col("size") / SHINGLES_PER_LOAD
    clusters = link_within_groups(
        candidates.select("group", "node", load.alias("load"), "crowds"),
        texts,
        partial(
            _build_jaccard_predicate,
            width=width,
            threshold=Fraction(threshold).limit_denominator(),
        ),
        block_load,
    )
    members = store(candidates.join(clusters.drop("crowds"), "node"), "clusters")
    representatives = store_aggregate(
        members.groupBy("component").agg(F.min("doc_id").alias("owner")), "owners"
    )
    return members.join(representatives, "component").select("fingerprint", "owner")


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparison: PairPredicateFactory,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Return the connected components (`node`, `component`) of matching pairs that share a group.

    `members` has `group`, `node`, `load` and `crowds`; `payloads` has `node` and the columns that
    `comparison` reads. The result also has `crowds`, the number of multi-block groups a node is in.

    Each group is split into blocks of about `block_load`, and a few probe nodes are replicated to
    every block: a hash-based sample, plus the node with the highest input `crowds`, typically the
    original of many variants. Members connected to the leader probe within their block are also
    connected across blocks, so a large group of near-duplicates takes linear time. Only the
    remaining, unresolved members (`stray`) are then compared against the other blocks. Every pair
    is covered, and no task holds more than about two blocks at a time.
    """
    group_sizes = members.groupBy("group").agg(
        count("*").alias("members"),
        _parts(block_load),
        max_by("node", "crowds").alias("hub"),
    )
    group_sizes = store_aggregate(
        group_sizes.where("members > 1").withColumnRenamed("parts", "blocks"),
        "group-sizes",
    )
    num_probes = least(lit(NUM_PROBES), col("members") / col("blocks"))
    is_selected = (_hash_bucket("probe", "members") < num_probes) | (
        col("node") == col("hub")
    )
    is_probe = (col("blocks") > 1) & is_selected
    target_blocks = when(is_probe, _index_range("blocks")).otherwise(
        array(_hash_bucket("block", "blocks"))
    )
    assignments = members.join(group_sizes, "group").select(
        "group",
        "blocks",
        "node",
        "load",
        is_probe.alias("guest"),
        explode(target_blocks).alias("tile"),
    )
    forest = map_stream(
        _build_tiles(assignments, payloads),
        partial(_link_within_blocks, comparison=comparison),
        "group long, blocks long, block long, node long, load double, root long, stray boolean",
    )
    forest = store(forest, "forest")
    edges = forest.select(col("node").alias("a"), col("root").alias("b"))
    multi_block_members = forest.where(col("stray").isNotNull())
    if not multi_block_members.where("stray").isEmpty():
        cross_block_tiles = _build_tiles(
            _assign_cross_block_tiles(multi_block_members, block_load), payloads
        )
        link_tiles = partial(_link_across_blocks, comparison=comparison)
        edges = edges.union(map_stream(cross_block_tiles, link_tiles, "a long, b long"))

    components = connected_components(edges.where("a != b"))
    release_materialized(group_sizes)
    multi_block_counts = multi_block_members.groupBy("node").agg(
        count("*").alias("crowds")
    )
    return components.join(multi_block_counts, "node", "left").fillna(0, "crowds")


def _assign_cross_block_tiles(
    multi_block_members: DataFrame, block_load: int
) -> DataFrame:
    """Assign unresolved members, in roughly block-sized chunks, to every block but their own."""
    chunk_counts = store_aggregate(
        multi_block_members.where("stray").groupBy("group").agg(_parts(block_load)),
        "parties",
    )
    members = multi_block_members.join(chunk_counts, "group")
    block_members = members.withColumns(
        {"party": explode(_index_range("parts")), "guest": lit(False)}
    )
    unresolved_members = (
        members.where("stray")
        .withColumns({"party": _hash_bucket("party", "parts"), "guest": lit(True)})
        .withColumn(
            "block", explode(array_remove(_index_range("blocks"), col("block")))
        )
    )
    tile = (col("block") * col("parts") + col("party")).alias("tile")
    return block_members.unionByName(unresolved_members).select(
        "group", tile, "node", "root", "guest"
    )


def _index_range(count_column: str) -> Column:
    return sequence(lit(0), col(count_column) - 1)


def _parts(block_load: int) -> Column:
    return least(count("*"), ceil(F.sum("load") / block_load)).alias("parts")


def _hash_bucket(salt: str, count_column: str) -> Column:
    return pmod(xxhash64(lit(salt), "group", "node"), col(count_column))


def _build_tiles(assignments: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join tile assignments to their payloads and co-locate each tile, with `guest` rows first."""
    partitioned = assignments.join(payloads, "node").repartition("group", "tile")
    return partitioned.sortWithinPartitions("group", "tile", desc("guest"), "node")


def _align_slices_to_tiles(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch slices on tile boundaries and yield each batch with its tile sizes."""
    pending = None
    for batch in slices:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_run_starts(rows["group"].to_numpy(), rows["tile"].to_numpy())
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), np.diff(starts)
        pending = rows.slice(starts[-1])
    if pending is not None:
        yield pending, np.array([pending.num_rows])


def _link_within_blocks(
    slices: Iterator[pa.RecordBatch], comparison: PairPredicateFactory
) -> Iterator[Columns]:
    """Build a spanning forest per block. `stray` is null once a member's whole group is covered."""
    for rows, sizes in _align_slices_to_tiles(slices):
        tile = counts_to_run_ids(sizes)
        offsets = counts_to_offsets(sizes)
        row_ids = np.arange(rows.num_rows)
        is_probe = _to_bool_array(rows["guest"])
        node_ids = rows["node"].to_numpy()
        probe_ends = (offsets[:-1] + np.bincount(tile[is_probe], minlength=len(sizes)))[
            tile
        ]
        predicate = comparison(rows, tile)

        # The leader depends only on the probes, so every block of a group selects the same one.
        root = _union_matching_pairs(
            row_ids,
            row_ids[is_probe],
            row_ids + 1,
            probe_ends,
            offsets[tile],
            predicate,
        )
        probes_per_root = np.bincount(root[is_probe], minlength=len(row_ids))
        leader = np.lexsort((row_ids, -probes_per_root, tile))[offsets[:-1]][tile]
        right_starts = np.maximum(row_ids + 1, probe_ends)
        root = _union_matching_pairs(
            root, row_ids, right_starts, offsets[tile + 1], offsets[tile], predicate
        )

        is_complete = is_probe | (rows["blocks"].to_numpy() == 1)
        is_unresolved = (root != root[leader]) | ~is_probe[leader]
        should_emit = ~is_complete | (root != row_ids)
        yield {
            **{
                name: rows[name].filter(should_emit)
                for name in ("group", "blocks", "node", "load")
            },
            "block": rows["tile"].filter(should_emit),
            "root": node_ids[root[should_emit]],
            "stray": pa.array(
                is_unresolved[should_emit], mask=is_complete[should_emit]
            ),
        }


def _link_across_blocks(
    slices: Iterator[pa.RecordBatch], comparison: PairPredicateFactory
) -> Iterator[Columns]:
    """Compare each tile's unresolved members with its block and emit edges between merged roots."""
    for rows, sizes in _align_slices_to_tiles(slices):
        tile = counts_to_run_ids(sizes)
        offsets = counts_to_offsets(sizes)
        is_unresolved = _to_bool_array(rows["guest"])
        old_root = rows["root"].to_numpy()
        block_starts = (
            offsets[:-1] + np.bincount(tile[is_unresolved], minlength=len(sizes))
        )[tile]
        _, first_rows, inverse = np.unique(
            np.stack([tile, old_root], 1),
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        root = first_rows[inverse.ravel()]
        predicate = comparison(rows, tile)
        root = _union_matching_pairs(
            root,
            np.flatnonzero(is_unresolved),
            block_starts,
            offsets[tile + 1],
            offsets[tile],
            predicate,
        )
        merged_rows = first_rows[root[first_rows] != first_rows]
        yield {"a": old_root[merged_rows], "b": old_root[root[merged_rows]]}


def _union_matching_pairs(
    root: np.ndarray,
    left_rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    tile_starts: np.ndarray,
    predicate: PairPredicate,
) -> np.ndarray:
    """Union each left row `i` with its matches in `starts[i]:ends[i]` and return the new roots.

    Pairs that already share a root are skipped. Each vectorized step processes one left row per
    tile, which amortizes the overhead across small tiles.
    """
    step = left_rows - tile_starts[left_rows]
    order = np.argsort(step, kind="stable")
    for step_rows in np.split(left_rows[order], find_run_starts(step[order])[1:]):
        counts = ends[step_rows] - starts[step_rows]
        left = np.repeat(step_rows, counts)
        right = concat_ranges(starts[step_rows], counts)
        roots_differ = root[left] != root[right]
        if roots_differ.any():
            left = left[roots_differ]
            right = right[roots_differ]
            is_match = predicate(left, right)
            new_root = np.arange(len(root))
            new_root[root[right[is_match]]] = root[left[is_match]]
            root = new_root[root]
    return root


def _build_jaccard_predicate(
    rows: pa.RecordBatch, tile: np.ndarray, width: int, threshold: Fraction
) -> PairPredicate:
    sets = shingle_sets(rows["text"], width)
    row_ids, shingle_ids = _diff_from_tile_majority(sets, tile)
    diff_counts = np.bincount(row_ids, minlength=len(tile))
    # Differences unique to one row cannot intersect, so they only need to be counted.
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shingle_ids, shared_counts = shingle_ids[is_shared], np.bincount(
        row_ids[is_shared], minlength=len(tile)
    )
    starts = counts_to_offsets(shared_counts)
    in_left = np.zeros(len(sets.hashes), bool)

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unique_left = left[find_run_starts(left)]
        left_shingles = shingle_ids[
            concat_ranges(starts[unique_left], shared_counts[unique_left])
        ]
        in_left[left_shingles] = True
        hits = in_left[shingle_ids[concat_ranges(starts[right], shared_counts[right])]]
        in_left[left_shingles] = False
        sym_diff_size = (
            diff_counts[left]
            + diff_counts[right]
            - 2 * sum_runs(hits, counts_to_offsets(shared_counts[right]))
        )
        total_size = sets.sizes[left] + sets.sizes[right]
        return threshold.denominator * (
            total_size - sym_diff_size
        ) >= threshold.numerator * (total_size + sym_diff_size)

    return meets_threshold


def _diff_from_tile_majority(
    sets: ShingleSets, tile: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row indices and shingle ids where rows differ from their tile's majority.

    Two sets have the same symmetric difference as their diffs, which are small for near-duplicates.
    Shingle ids are distinct across tiles, so all tiles can be processed in one array.
    """
    row_ids = counts_to_run_ids(sets.sizes)
    encoded = pa.array(sets.hashes + mix64(tile)[row_ids]).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    shingle_tiles = np.zeros(len(encoded.dictionary), np.int64)
    shingle_tiles[shingle_ids] = tile[row_ids]
    is_majority = 2 * np.bincount(shingle_ids) > np.bincount(tile)[shingle_tiles]

    majority_ids = np.flatnonzero(is_majority)
    starts, ends = (
        np.searchsorted(shingle_tiles[majority_ids], tile, side)
        for side in ("left", "right")
    )
    is_missing = np.ones((ends - starts).sum(), bool)
    is_majority_entry = is_majority[shingle_ids]
    base_offsets = counts_to_offsets(ends - starts)[:-1] - starts
    is_missing[
        base_offsets[row_ids[is_majority_entry]]
        + (np.cumsum(is_majority) - 1)[shingle_ids[is_majority_entry]]
    ] = False
    diff_rows, diff_shingles, _ = count_pairs(
        np.append(
            row_ids[~is_majority_entry], counts_to_run_ids(ends - starts)[is_missing]
        ),
        np.append(
            shingle_ids[~is_majority_entry],
            majority_ids[concat_ranges(starts, ends - starts)[is_missing]],
        ),
    )
    return diff_rows, diff_shingles


def _to_bool_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
