"""Cutting repeated paragraphs and passages out of every document but the first that has them."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    struct,
    when,
)

from airtally.llm import linking, paragraphs, passages
from airtally.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    sanitize_text,
    unique_column_name,
    join_document_results,
)
from airtally.llm.near_duplicates import SHINGLE_WORDS, JACCARD_THRESHOLD
from airtally.llm.runtime import Columns, map_slices, row_function
from airtally.llm.storage import frees_scratch, store, store_aggregate

MIN_WORDS = 50
FALSE_NEGATIVE_RATE = 1e-3


@frees_scratch
def repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    *,
    miss_rate: float = FALSE_NEGATIVE_RATE,
    block_load: int = linking.BLOCK_LOAD,
) -> DataFrame:
    """Find the text that each document repeats from one with a smaller `doc_id`.

    Paragraphs, meaning lines of at least `min_words` words, are banded by MinHash so that a pair at
    `threshold` is missed with probability `miss_rate`. Colliding ones are linked if the exact
    Jaccard similarity of their shingles reaches the threshold. A connected cluster stays in its
    first document and is a repeat everywhere else.

    A quotation often begins inside one paragraph and ends inside another, and then no two whole
    paragraphs are alike. So every run of `min_words` words that an earlier document holds word for
    word is a repeat too, whatever white space or ASCII case it has.

    Returns `doc_id`, `text_hash` and `spans` (`start`, `end`, in UTF-8 bytes, possibly overlapping)
    for the documents that have any. What repeats only under one id is no repeat. Rows without an
    id or a text take no part, and long texts are read whole.
    """
    texts = select_keyed_texts(docs).where(col("doc_id").isNotNull())
    banding = linking.Banding.tuned(paragraphs.NUM_PERMUTATIONS, threshold, miss_rate)
    search = paragraphs.ParagraphSearch(
        min_words, shingle_words, threshold, banding, block_load
    )

    segments = passages.find_shared_segments(texts, min_words)
    sketches = search.sketches(texts)
    nodes = linking.deduplicate_sketches(sketches)
    candidates = search.candidates(nodes)

    # Both searches need a second look at some of the text, and one join serves them.
    place = [*ROW_KEY, "start", "end"]
    wanted = candidates.select(*place, "node").unionByName(
        segments.where("NOT repeated").select(*place), allowMissingColumns=True
    )
    excerpts = _build_excerpts(texts, wanted)
    of_paragraph = col("node").isNotNull()
    paragraph_texts = excerpts.where(of_paragraph).select("node", "text")
    repeats = (
        search.repeats(sketches, nodes, candidates, paragraph_texts)
        .union(segments.where("repeated").select(*place))
        .union(passages.find_repeated_windows(excerpts.where(~of_paragraph), min_words))
    )
    spans = repeats.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return store_aggregate(spans, "repeats")


def remove_spans(
    docs: DataFrame, spans: DataFrame, report: str = "removed"
) -> DataFrame:
    """Cut the result of `repeated_spans` out of `text`, keeping all rows and all other columns.

    The parts that remain are trimmed and joined by line breaks, so a cut never splices a new
    sentence together. A text without repeats, a null one too, stays exactly as it is. The struct
    column `report`, which replaces any column of that name, has the number of `words` removed and
    the merged `spans`.
    """
    name = unique_column_name(docs, "repeats")
    found = col(name)
    cut = row_function(
        docs.sparkSession,
        _remove_spans_from_batch,
        "text string, words long, spans array<struct<start: int, end: int>>",
        when(found.isNotNull(), sanitize_text("text")).alias("text"),
        found["spans"].alias("spans"),
    )
    changes = {
        "text": coalesce(found["text"], "text"),
        report: found.dropFields("text"),
    }
    # As a plain column, the cut would be made once more for any filter on its result.
    made_once = join_document_results(docs, spans, name).withColumn(
        name, explode(array(cut))
    )
    return made_once.withColumns(changes).drop(name)


def _build_excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    requests = wanted.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end", "node")).alias("requests")
    )
    sources = texts.join(requests, ROW_KEY).dropDuplicates(ROW_KEY)
    schema = "doc_id long, text_hash long, start int, node long, text binary"
    return store(map_slices(sources, _slice_excerpts, schema), "excerpts")


def _slice_excerpts(rows: pa.RecordBatch) -> Columns:
    texts = rows["text"].cast(pa.binary()).to_pylist()
    row = rows["requests"].value_parent_indices()
    start, end, node = rows["requests"].flatten().flatten()
    places = zip(*(column.to_numpy().tolist() for column in (row, start, end)))
    return {
        **{name: rows[name].take(row) for name in ROW_KEY},
        "start": start,
        "node": node,
        "text": [texts[number][first:last] for number, first, last in places],
    }


def _remove_spans_from_batch(rows: pa.RecordBatch) -> Columns:
    texts = rows["text"].cast(pa.binary()).to_pylist()
    columns = rows["spans"].value_parent_indices(), *rows["spans"].flatten().flatten()
    merged = [[] for _ in texts]
    for row, start, end in sorted(
        zip(*(column.to_numpy().tolist() for column in columns))
    ):
        spans = merged[row]
        if spans and not texts[row][spans[-1][1] : start].strip():
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))

    remainders, words = [], []
    for text, spans in zip(texts, merged):
        edges = [0, *(edge for span in spans for edge in span), None]
        parts = (text[start:end].strip() for start, end in zip(edges[::2], edges[1::2]))
        remainders.append(b"\n".join(filter(None, parts)) if spans else None)
        words.append(sum(len(text[start:end].split()) for start, end in spans))
    return {"text": remainders, "words": words, "spans": merged}
