"""Approximate nearest neighbours by a permutation index (Amato and Savino, 2008).

Vectors that lie close together see the same pivots as nearest, in much the same order. Each vector
is posted in the inverted files of its nearest pivots, with their places in its order. A query reads
the files of its own nearest pivots, which gives its footrule distance to every vector, and measures
the true distance to the best of those only.

The files are split by vector, not by pivot, so a popular pivot or a much-copied vector is spread
evenly over all shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from airtally.llm.arrays import counts_to_offsets
from airtally.llm.runtime import (
    Columns,
    arrow_layout,
    map_stream,
    prepare_workers,
    to_record_batch,
)
from airtally.llm.sampling import is_sampled
from airtally.llm.storage import store
from airtally.sources.scratch import release_materialized

NUM_PIVOTS = 256
NEAREST_PIVOTS = 64
SAMPLE_ROWS = 4096
SHARD_VALUES = 1 << 18
BATCH_VALUES = 1 << 22
TARGET_RECALL = 0.98

_QUERIES_PER_BLOCK = 512
_CALIBRATION_QUERIES = 256
_CALIBRATION_NEIGHBOURS = 10
_MIN_RERANKED_PER_NEIGHBOUR = 10
_SHARD_SCHEMA = (
    "ids binary, vectors binary, file_bounds binary, posted binary, weights binary"
)


@dataclass(frozen=True)
class InvertedFiles:
    """For each pivot, the rows that count it among their nearest. The nearest weighs most."""

    file_bounds: np.ndarray
    posted: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, pivots: np.ndarray, nearest: int
    ) -> "InvertedFiles":
        """Post every vector under its `nearest` pivots."""
        remoteness = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
        permutations = np.argsort(remoteness, axis=1)[:, :nearest].ravel()
        row, place = np.divmod(np.argsort(permutations, kind="stable"), nearest)
        bounds = counts_to_offsets(np.bincount(permutations, minlength=len(pivots)))
        return cls(bounds, row.astype(np.uint16), (nearest - place).astype(np.uint8))

    def footrule(self, queries: "InvertedFiles") -> np.ndarray:
        """Spearman's footrule of every query and row; an unlisted pivot stands just past the end.

        With weights for places, |a - b| = a + b - 2 min(a, b), so only shared pivots take work.
        """
        rows = int(self.posted.max()) + 1
        nearest = int(self.weights.max())
        shared = np.zeros((int(queries.posted.max()) + 1, rows), np.uint16)
        for pivot in np.flatnonzero(np.diff(queries.file_bounds)):
            own, asked = (
                slice(*side.file_bounds[pivot : pivot + 2]) for side in (self, queries)
            )
            weight_of_row = np.zeros(rows, np.uint8)
            weight_of_row[self.posted[own]] = self.weights[own]
            shared[queries.posted[asked]] += np.minimum(
                queries.weights[asked, None], weight_of_row
            )
        return nearest * (nearest + 1) - 2 * shared


class _VectorBlock(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    files: InvertedFiles


@dataclass(frozen=True)
class PermutationIndex:
    """Stored `shards` of vectors with their inverted files. See `build_index`."""

    shards: DataFrame
    pivots: np.ndarray
    nearest_pivots: int
    rerank_share: float

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        skip_own_id: bool = True,
        batch_values: int = BATCH_VALUES,
    ) -> DataFrame:
        """The `k` nearest vectors found for each query (`vec_id`, `embedding`).

        Queries are broadcast in batches of about `batch_values` components, and each batch is one
        scan of the index, which is never shuffled. In every shard the best `rerank_share` by
        footrule, with all ties, are measured exactly. Returns `query_id`, `rank` (from 1), `vec_id`
        and `score`, the Euclidean distance in double precision. Ties go to the smaller `vec_id`.
        Queries that could not be indexed have no rows; those that share an id share one ranking.
        """
        length = self.pivots.shape[1]
        asked = store(
            _filter_valid_vectors(queries)
            .where(size("embedding") == length)
            .distinct(),
            "queries",
        )
        batches = max(
            math.ceil(asked.count() * max(length, self.nearest_pivots) / batch_values),
            1,
        )
        batch = pmod(xxhash64("vec_id"), lit(batches))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        answers = []
        for number in range(batches):
            shared = queries.sparkSession.sparkContext.broadcast(
                self._query_blocks(asked.where(batch == number).toArrow())
            )
            search = partial(
                _search_shards,
                blocks=shared,
                k=k,
                share=self.rerank_share,
                skip_own_id=skip_own_id,
            )
            found = map_stream(
                self.shards, search, "query_id long, vec_id long, score double"
            )
            ranked = found.select("query_id", rank.alias("rank"), "vec_id", "score")
            answers.append(store(ranked.where(col("rank") <= k), "neighbours"))
            shared.destroy()
        release_materialized(asked)
        return reduce(DataFrame.union, answers)

    def recall(self, queries: DataFrame, k: int = 10) -> float:
        """The share of the true neighbours that `search` finds, against measuring every vector."""
        pair = ["query_id", "vec_id"]
        exact = replace(self, rerank_share=1.0).search(queries, k).select(*pair)
        found = self.search(queries, k).select(*pair, lit(1).alias("found"))
        share = (
            exact.join(found, pair, "left")
            .agg(avg(coalesce("found", lit(0))))
            .first()[0]
        )
        return 1.0 if share is None else share

    def _query_blocks(self, queries: pa.Table) -> list[_VectorBlock]:
        blocks = []
        for start in range(0, queries.num_rows, _QUERIES_PER_BLOCK):
            some = queries.slice(start, _QUERIES_PER_BLOCK)
            vectors = _to_matrix(some["embedding"])
            files = InvertedFiles.of(vectors, self.pivots, self.nearest_pivots)
            blocks.append(_VectorBlock(some["vec_id"].to_numpy(), vectors, files))
        return blocks


def build_index(
    vectors: DataFrame,
    *,
    pivots: int = NUM_PIVOTS,
    nearest_pivots: int = NEAREST_PIVOTS,
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    shard_values: int = SHARD_VALUES,
) -> PermutationIndex:
    """Index every usable row of `vectors` (`vec_id`, `embedding`).

    A sample of at most `sample_rows` distinct vectors supplies the pivots. It also shows, against
    brute force, how large a share of the footrule ranking must be reranked for `target_recall`.
    A shard has about `shard_values` components.

    A row takes no part if its id or vector is null, if the vector is zero or holds a null or
    non-finite component, or if its length is not the most common one. A repeated row counts once.
    Other columns are ignored, and an empty index finds nothing.
    """
    if not 0 < nearest_pivots < 256:
        raise ValueError(
            f"A vector is posted under 1 to 255 pivots, not {nearest_pivots}"
        )
    usable = _filter_valid_vectors(vectors)
    lengths = usable.groupBy(size("embedding").alias("length")).count()
    length, rows = lengths.orderBy(desc("count"), "length").first() or (1, 0)
    usable = usable.where(size("embedding") == length)

    drawn = (
        usable.where(is_sampled(usable, sample_rows, "vec_id"))
        .select("embedding")
        .distinct()
    )
    sample = drawn.orderBy(xxhash64("embedding")).limit(sample_rows).toArrow()
    sample = (
        _to_matrix(sample["embedding"]) if sample.num_rows else np.ones((1, length))
    )
    chosen = sample[:pivots]
    nearest = min(nearest_pivots, len(chosen))

    shard_rows = min(max(shard_values // length, 16), 1 << 13)
    shard_count = max(math.ceil(rows / shard_rows), 1)
    shards = store(_build_shards(usable, shard_count, chosen, nearest), "index")
    share = _calibrate_rerank_fraction(sample, chosen, nearest, target_recall)
    return PermutationIndex(shards, chosen, nearest, share)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """NaN counts as the greatest number, and a search that fails beside a null gives null."""
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    low = array_min("embedding")
    high = array_max("embedding")
    has_no_null = array_contains("embedding", math.inf).isNotNull()
    finite = (low > -math.inf) & (high < math.inf)
    return rows.where(
        col("vec_id").isNotNull() & has_no_null & finite & ((low < 0) | (high > 0))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _build_shards(
    rows: DataFrame, count: int, pivots: np.ndarray, nearest: int
) -> DataFrame:
    prepare_workers(rows.sparkSession)
    layout = arrow_layout(_SHARD_SCHEMA)

    def build(shard: pa.Table) -> pa.Table:
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["embedding"])
        files = InvertedFiles.of(vectors, pivots, nearest)
        arrays = {"ids": ids, "vectors": vectors, **vars(files)}
        columns = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.Table.from_batches([to_record_batch(columns, layout)])

    shard = pmod(xxhash64("vec_id", "embedding"), lit(count))
    return (
        rows.distinct()
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(build, _SHARD_SCHEMA)
    )


def _calibrate_rerank_fraction(
    sample: np.ndarray, pivots: np.ndarray, nearest: int, recall: float
) -> float:
    queries = sample[-_CALIBRATION_QUERIES:]
    files, asked = (
        InvertedFiles.of(side, pivots, nearest) for side in (sample, queries)
    )
    footrule = files.footrule(asked)
    remoteness = (sample**2).sum(axis=1) - 2 * queries @ sample.T
    neighbours = np.argsort(remoteness, axis=1)[:, 1 : _CALIBRATION_NEIGHBOURS + 1]
    needed = np.take_along_axis(footrule, neighbours, axis=1)
    shares = (footrule[:, None, :] <= needed[:, :, None]).mean(axis=2)
    return float(np.quantile(shares, recall)) if shares.size else 1.0


def _search_shards(
    slices: Iterator[pa.RecordBatch],
    blocks: Broadcast,
    k: int,
    share: float,
    skip_own_id: bool,
) -> Iterator[Columns]:
    """The `k` best of all this task's shards, for every query."""
    nothing = np.empty(0, np.int64), np.empty(0)
    best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for shard in (
        _deserialize_shard(**row) for rows in slices for row in rows.to_pylist()
    ):
        wanted = max(math.ceil(share * len(shard.ids)), _MIN_RERANKED_PER_NEIGHBOUR * k)
        last = min(wanted, len(shard.ids)) - 1
        for block in blocks.value:
            footrules = shard.files.footrule(block.files)
            for query_id, query, footrule in zip(
                block.ids.tolist(), block.vectors, footrules
            ):
                close = np.flatnonzero(footrule <= np.partition(footrule, last)[last])
                close = close[shard.ids[close] != query_id] if skip_own_id else close
                distances = np.sqrt(np.square(shard.vectors[close] - query).sum(axis=1))
                ids, scores = best.get(query_id, nothing)
                ids, scores = np.append(ids, shard.ids[close]), np.append(
                    scores, distances
                )
                order = np.lexsort((ids, scores))[:k]
                best[query_id] = ids[order], scores[order]
    if best:
        ids, scores = zip(*best.values())
        yield {
            "query_id": np.repeat(list(best), [len(each) for each in ids]),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }


def _deserialize_shard(
    ids: bytes, vectors: bytes, file_bounds: bytes, posted: bytes, weights: bytes
) -> _VectorBlock:
    numbers = np.frombuffer(ids, np.int64)
    files = InvertedFiles(
        np.frombuffer(file_bounds, np.int64),
        np.frombuffer(posted, np.uint16),
        np.frombuffer(weights, np.uint8),
    )
    return _VectorBlock(
        numbers, np.frombuffer(vectors).reshape(len(numbers), -1), files
    )
