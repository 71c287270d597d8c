"""Detect benchmark contamination in documents with one Wu-Manber scan and no corpus shuffle."""

import math
from collections.abc import Iterable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    col,
    collect_set,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from airtally.llm.arrays import counts_to_offsets, counts_to_run_ids, concat_ranges
from airtally.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    unique_column_name,
    join_document_results,
)
from airtally.llm.runtime import Columns, row_function
from airtally.llm.storage import store
from airtally.llm.wu_manber import PADDING, PatternSet

WINDOW_WORDS = 13
CONTAMINATION_RATIO_DENOMINATOR = 20
SHARD_BYTES = 16 << 20

# Lowercase ASCII letters and treat non-alphanumeric ASCII characters as word separators.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_MATCH_SCHEMA = (
    "n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>"
)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    report: str = "contamination",
    *,
    window_words: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a struct column describing the n-gram overlap between `text` and the benchmark items.

    `benchmark` has `item_id` and `text`. An n-gram is `window_words` consecutive words of an item,
    or the whole item if shorter. A word is matched if it lies within any occurrence of an n-gram.
    The struct has `n_words`, `n_hit`, the matched `spans` (`start`, `end`, as word offsets), the
    `item_ids` as sorted strings, and `contaminated`, which is true if there are matches and they
    cover at least `1 / ratio_denominator` of the words.

    The index is broadcast in shards of about `shard_bytes` of benchmark text. A single shard needs
    no shuffle. Each additional shard costs another scan, and a join merges the results.

    All rows are preserved, including duplicates and rows with a null id. An existing column with
    the name given by `report` is replaced. Null text has no words, and long texts are not
    truncated. Items with no words never match; items with a null id can match but are omitted from
    `item_ids`. An empty benchmark produces no matches.
    """
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("binary").alias("text")
    ).where(length("text") > 0)
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 0
    num_shards = max(math.ceil(total_bytes / shard_bytes), 1)
    shard_id = pmod(xxhash64(*items.columns), lit(num_shards))
    scans = (
        _build_scan_column(items.where(shard_id == i), window_words)
        for i in range(num_shards)
    )

    temp_col = unique_column_name(docs, "finding")
    if num_shards == 1:
        annotated_docs = docs.withColumn(temp_col, next(scans))
    else:
        annotated_docs = join_document_results(
            docs, _merge_scan_results(select_keyed_texts(docs), scans), temp_col
        )

    scan_result = col(temp_col)
    spans = scan_result["spans"]
    matched_words = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    summary = struct(
        scan_result["n_words"].alias("n_words"),
        matched_words.alias("n_hit"),
        spans.alias("spans"),
        sort_array(array_distinct(scan_result["item_ids"])).alias("item_ids"),
        (
            (matched_words > 0)
            & (matched_words * ratio_denominator >= scan_result["n_words"])
        ).alias("contaminated"),
    )
    return (
        annotated_docs.withColumn(temp_col, summary)
        .drop(*{report} - {temp_col})
        .withColumnRenamed(temp_col, report)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by `with_contamination`, preserving all input columns."""
    temp_col = unique_column_name(docs, "contamination")
    annotated_docs = with_contamination(docs, benchmark, temp_col, **options)
    return annotated_docs.where(~col(temp_col)["contaminated"]).drop(temp_col)


class _WordBuffer:
    """A buffer of normalized texts, one per line, with each word enclosed by single spaces."""

    def __init__(self, texts: Iterable[bytes | None]):
        lines = [
            b" ".join(
                [b"", *(text or b"").translate(_NORMALIZATION_TABLE).split(), b"\n"]
            )
            for text in texts
        ]
        self.buffer = b"".join([*lines, PADDING])
        self.spaces = np.flatnonzero(np.frombuffer(self.buffer, np.uint8) == ord(" "))
        line_starts = counts_to_offsets(
            np.array([len(line) for line in lines], np.int64)
        )
        word_offsets = np.searchsorted(self.spaces, line_starts)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets) - 1


class _WindowIndex:
    """An index of benchmark n-grams. Each includes its outer spaces to match whole words only."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], width: int):
        words = _WordBuffer(texts)
        self._item_ids = item_ids
        self._widths = np.minimum(words.counts, width)
        ngram_counts = np.where(words.counts > 0, words.counts - self._widths + 1, 0)
        self._items = counts_to_run_ids(ngram_counts).astype(np.int32)
        start_indices = concat_ranges(words.firsts, ngram_counts)
        space_offsets = words.spaces.astype(np.int32)
        end_offsets = space_offsets[start_indices + self._widths[self._items]] + 1
        self._patterns = PatternSet(
            words.buffer, space_offsets[start_indices], end_offsets
        )

    def find(self, batch: pa.RecordBatch) -> Columns:
        words = _WordBuffer(batch["text"].to_pylist())
        match_ends = np.zeros(len(words.spaces), np.int64)
        item_ids = [set() for _ in range(batch.num_rows)]
        for position, ngram_idx in self._patterns.occurrences(words.buffer):
            word_idx = words.spaces.searchsorted(position)
            item_idx = self._items[ngram_idx]
            match_ends[word_idx] = max(
                match_ends[word_idx], word_idx + self._widths[item_idx]
            )
            item_ids[words.firsts.searchsorted(word_idx, "right") - 1].add(
                self._item_ids[item_idx]
            )

        is_matched = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        spans = [[] for _ in range(batch.num_rows)]
        for start, end in np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(
            -1, 2
        ):
            row_idx = words.firsts.searchsorted(start, "right") - 1
            spans[row_idx].append(
                (start - words.firsts[row_idx], end - words.firsts[row_idx])
            )
        non_null_ids = [list(ids - {None}) for ids in item_ids]
        return {"n_words": words.counts, "spans": spans, "item_ids": non_null_ids}


def _build_scan_column(items: DataFrame, width: int) -> Column:
    rows = items.distinct().collect()
    index = _WindowIndex(
        [row.item_id for row in rows], [bytes(row.text) for row in rows], width
    )
    broadcast_index = items.sparkSession.sparkContext.broadcast(index)
    text = col("text").cast("binary").alias("text")
    return row_function(
        items.sparkSession,
        lambda batch: broadcast_index.value.find(batch),
        _MATCH_SCHEMA,
        text,
    )


def _merge_scan_results(texts: DataFrame, scans: Iterable[Column]) -> DataFrame:
    """Materialize each scan in turn, so executors use one shard at a time, and merge the results."""
    shard_results = []
    for scan in scans:
        result = texts.select(*ROW_KEY, scan.alias("found")).select(*ROW_KEY, "found.*")
        shard_results.append(
            store(
                result.where("size(spans) > 0") if shard_results else result, "findings"
            )
        )
    array_aggs = (
        flatten(collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    merged = (
        reduce(DataFrame.union, shard_results)
        .groupBy(*ROW_KEY, "n_words")
        .agg(*array_aggs)
    )
    return store(merged.withColumn("spans", _merge_spans(col("spans"))), "findings")


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        extended = last.withField("end", greatest(last.end, span.end))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended)
        return when(last.end >= span.start, merged).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), F.slice(spans, 1, 0), merge_or_append)
