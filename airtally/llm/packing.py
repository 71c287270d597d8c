"""Best-fit packing of documents into training sequences, planned from a length histogram."""

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from airtally.llm.arrays import counts_to_run_ids, concat_ranges
from airtally.llm.documents import select_keyed_texts
from airtally.llm.runtime import Columns, map_stream
from airtally.llm.storage import store
from airtally.llm.tokenizing import load_tokenizer, broadcast_tokenizer

SEQUENCE_TOKENS = 4096
RANK_SALT_BUCKETS = 1024


class SlotRange(NamedTuple):
    """Slots for the chunks of one length with ranks in [`first_rank`, `end_rank`).

    The chunks fill consecutive sequences starting at `first_sequence`. Each sequence holds
    `per_sequence` of them, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    id_type: str | None = "<u4",
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `end_id`. Only documents longer than
    `capacity` are split, into full chunks plus a remainder. Returns one row per chunk: `doc_id`,
    `piece` (zero-based chunk index), `start` (token offset in the document), `length`, `ids_crc32`
    (checksum of the ids as little-endian 32-bit integers), `ids`, `sequence_id` and `offset`. `ids`
    holds the token ids serialized as the NumPy dtype `id_type`, which must be wide enough for them.
    If `id_type` is None, only the layout is computed and `ids` is null.

    A null or empty text encodes to just `end_id`. Every row is packed, including duplicates and
    rows with a null id. Chunks of equal length are ordered by hash, so the layout is deterministic.
    Other columns are ignored. Empty input gives empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    chunks = map_stream(
        select_keyed_texts(docs).drop("text_hash"),
        partial(
            _tokenize_and_chunk,
            tokenizer=tokenizer,
            end_id=end_id,
            capacity=capacity,
            id_type=id_type,
        ),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary",
    )
    return place_pieces(
        store(chunks, "pieces"), ["doc_id", "piece", "ids_crc32"], capacity
    )


def place_pieces(
    chunks: DataFrame, key: list[str], capacity: int, num_salts: int = RANK_SALT_BUCKETS
) -> DataFrame:
    """Assign each row a `sequence_id` and `offset` based on its `length` (1 to `capacity`).

    Only the length histogram is collected to the driver. Each chunk takes the planned slot for its
    rank among chunks of the same length. To avoid skew, ranks are computed per salt and offset by
    the row counts of the preceding salts, so even the most common length is spread over `num_salts`
    window partitions. `key` orders the chunks.
    """
    salted = chunks.withColumn("salt", pmod(xxhash64(*key), lit(num_salts)))
    counts = store(salted.groupBy("length", "salt").count(), "length-counts")
    histogram = dict(counts.groupBy("length").agg(F.sum("count")).collect())
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(list(slots.T), SlotRange._fields)
    )

    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    rank_offsets = counts.select(
        "length", "salt", (cumulative_count - col("count")).alias("shift")
    )
    rank_in_salt = row_number().over(Window.partitionBy("length", "salt").orderBy(*key))
    return (
        salted.join(rank_offsets, ["length", "salt"])
        .withColumn("rank", col("shift") + rank_in_salt - 1)
        .join(broadcast(plan), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .select(
            *chunks.columns,
            expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
                "sequence_id"
            ),
            expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
                "offset"
            ),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit-decreasing packing over runs of equally full sequences, not individual ones.

    Each length opens or splits at most three runs, and filling a run uses over half its free space.
    The plan therefore has at most about `capacity * log(capacity)` entries, regardless of counts.
    """
    plan, num_sequences = [], 0
    runs: list[tuple[int, int, int]] = []
    for length in sorted(histogram, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}"
            )
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index < len(runs):
                free_space, first_sequence, run_size = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = num_sequences
                run_size = -(-remaining // (capacity // length))
                num_sequences += run_size
            per_sequence = min(free_space // length, remaining)
            num_used = min(run_size, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += num_used * per_sequence
            if free_space > per_sequence * length:
                insort(
                    runs, (free_space - per_sequence * length, first_sequence, num_used)
                )
            if run_size > num_used:
                insort(
                    runs, (free_space, first_sequence + num_used, run_size - num_used)
                )
    return plan


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated `ids` and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks)
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_chunk(
    slices: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    capacity: int,
    id_type: str | None,
) -> Iterator[Columns]:
    encoder = load_tokenizer(tokenizer.value)
    for pre_tokens, batches in encoder.read(slices):
        encoded_pre_tokens = encoder.pieces_of(pre_tokens)
        for rows, texts in batches:
            encoded = texts.substitute(encoded_pre_tokens)
            ids = np.insert(encoded.values, encoded.bounds[1:], end_id).astype(
                "<u4", copy=False
            )
            if id_type and ids.max() > np.iinfo(id_type).max:
                raise ValueError(f"The id {ids.max()} does not fit the type {id_type}")
            doc_lengths = np.diff(encoded.bounds) + 1
            chunk_counts = -(-doc_lengths // capacity)
            row_ids = counts_to_run_ids(chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[row_ids] - chunk_indices * capacity, capacity
            )
            chunks = np.split(ids, np.cumsum(chunk_lengths)[:-1])
            yield {
                "doc_id": rows["doc_id"].take(row_ids),
                "piece": chunk_indices,
                "start": chunk_indices * capacity,
                "length": chunk_lengths,
                "ids_crc32": [zlib.crc32(chunk) for chunk in chunks],
                "ids": [
                    chunk.astype(id_type).tobytes() if id_type else None
                    for chunk in chunks
                ],
            }
