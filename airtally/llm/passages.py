"""Detect word sequences that also occur in an earlier document, at any position.

Shuffling one hash per word window would move more bytes than the text itself, so windows are
grouped by winnowing (Schleimer, Wilkerson and Aiken, 2003). A window's anchor is the minimum hash
of its half-width n-grams. Adjacent windows usually share an anchor and are merged into a segment.
Identical windows have identical anchors, so only segments whose anchor occurs in multiple documents
are candidates. Segments that match an earlier segment are marked as duplicates in full, and only
the remaining candidates are expanded into windows.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from airtally.llm.arrays import find_run_starts
from airtally.llm.documents import ROW_KEY
from airtally.llm.runtime import Columns, map_slices
from airtally.llm.storage import store, store_aggregate
from airtally.llm.words import Words
from airtally.sources.scratch import release_materialized

_SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int, digest long"


def find_shared_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the spans of segments that may share a window of `width` words with another document.

    `repeated` is true if the entire segment occurs in an earlier document. The remaining segments
    must be checked with `find_repeated_windows`.
    """
    segments = map_slices(
        texts, partial(_extract_segments, width=width), f"{_SPAN_SCHEMA}, anchor long"
    )
    segments = store(segments, "segments")
    anchors = segments.groupBy("anchor").agg(
        _has_multiple_values("doc_id").alias("shared"),
        _has_multiple_values("digest").alias("varied"),
    )
    anchors = store_aggregate(anchors.where("shared").drop("shared"), "anchors")
    candidates = store(segments.join(anchors, "anchor"), "suspects")
    release_materialized(segments, anchors)
    flagged = _with_repeated_flag(candidates).where("repeated OR varied")
    shared_segments = store(
        flagged.select(*ROW_KEY, "start", "end", "repeated"), "shared-segments"
    )
    release_materialized(candidates)
    return shared_segments


def find_repeated_windows(excerpts: DataFrame, width: int) -> DataFrame:
    """Return the spans of excerpt windows that also occur in an excerpt of an earlier document."""
    windows = store(
        map_slices(excerpts, partial(_extract_windows, width=width), _SPAN_SCHEMA),
        "windows",
    )
    return (
        _with_repeated_flag(windows).where("repeated").select(*ROW_KEY, "start", "end")
    )


def _with_repeated_flag(spans: DataFrame) -> DataFrame:
    first_docs = spans.groupBy("digest").agg(
        F.min("doc_id").alias("owner"), _has_multiple_values("doc_id").alias("shared")
    )
    first_docs = store_aggregate(
        first_docs.where("shared").drop("shared"), "span-owners"
    )
    is_repeated = col("doc_id") > coalesce("owner", "doc_id")
    return spans.join(first_docs, "digest", "left").withColumn("repeated", is_repeated)


def _has_multiple_values(col_name: str) -> Column:
    return F.min(col_name) != F.max(col_name)


def _extract_segments(rows: pa.RecordBatch, width: int) -> Columns:
    words = Words(rows["text"])
    ngram_size = (width + 1) // 2
    hashes = words.hash_runs(np.arange(max(len(words) - ngram_size + 1, 0)), ngram_size)
    windows = words.windows(width)
    anchors = _sliding_minimum(hashes, width - ngram_size + 1)[windows]
    text_offsets = np.repeat(words.firsts, np.maximum(words.counts - width + 1, 0))
    starts = find_run_starts(anchors, text_offsets)
    lengths = np.diff(starts, append=len(windows)) + width - 1
    return _build_spans(rows, words, windows[starts], lengths) | {
        "anchor": anchors[starts].view(np.int64)
    }


def _extract_windows(excerpts: pa.RecordBatch, width: int) -> Columns:
    words = Words(excerpts["text"])
    return _build_spans(
        excerpts, words, words.windows(width), width, excerpts["start"].to_numpy()
    )


def _build_spans(
    rows: pa.RecordBatch,
    words: Words,
    start_indices: np.ndarray,
    word_counts: np.ndarray | int,
    base_offsets: np.ndarray | None = None,
) -> Columns:
    row_indices, starts, ends = words.locate(start_indices, word_counts)
    offsets = 0 if base_offsets is None else base_offsets[row_indices]
    return {
        **{name: rows[name].take(row_indices) for name in ROW_KEY},
        "start": offsets + starts,
        "end": offsets + ends,
        "digest": words.hash_runs(start_indices, word_counts).view(np.int64),
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
