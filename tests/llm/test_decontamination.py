"""Tests for Wu-Manber search and benchmark contamination against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm.decontamination import drop_contaminated, with_contamination
from airtally.llm.wu_manber import PADDING, PatternSet
from tests.builders import make_df
from tests.comparison import rows_of
from tests.llm.corpora import make_documents_df, get_physical_plan, words

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_expected_contamination(text, items):
    doc_words = split(text)
    positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, split(item)) for item_id, item in items):
        width = min(len(item), 13)
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in ngrams:
                positions.update(range(i, i + width))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(doc_words),
        positions,
        item_ids,
        bool(positions) and 20 * len(positions) >= len(doc_words),
    )


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 10**9),
    st.integers(0, 1500),
    st.lists(st.integers(1, 200), max_size=12),
)
def test_every_occurrence_of_every_pattern_is_found(seed, size, lengths):
    rng = random.Random(seed)
    source = bytes(rng.choices(b"ab \xff", k=400))
    text = bytes(rng.choices(b"ab \xff", k=size)) + source[rng.randrange(400) :]
    spans = [
        (start := rng.randrange(401 - length), start + length) for length in lengths
    ]
    patterns = PatternSet(source + PADDING, *np.array(spans, int).reshape(-1, 2).T)
    assert sorted(patterns.occurrences(text + PADDING)) == [
        (offset, pattern_id)
        for offset in range(len(text))
        for pattern_id, (start, end) in enumerate(spans)
        if text.startswith(source[start:end], offset)
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 600])
def test_contamination_matches_brute_force_ngram_scan(spark, shard_bytes):
    rng = random.Random(0)
    first, second = (" ".join(words(rng, 40)) for _ in range(2))
    ngram = " ".join(f"n{i}" for i in range(13))
    items = [
        (10, first),
        (9, first),
        (9, first),
        (2, second),
        (3, ngram),
        (4, "Short, item!"),
    ]
    items += [(5, "x"), (6, "?!"), (7, None), (None, "nameless item"), (8, "la " * 14)]
    texts = [
        first,
        second.upper(),
        f"{first[:200]}\n{second[100:]}",
        "short_item x",
        "xx shortitem",
    ]
    texts += [
        None,
        "",
        "...",
        "short",
        "item",
        "a nameless item",
        "la " * 500,
        ngram[1:],
    ]
    texts += [f"{ngram} {'pad ' * count}" for count in (247, 248, 300_000)]
    rows = [*enumerate(texts), (0, first), (None, second)]

    actual = with_contamination(
        make_documents_df(spark, rows),
        make_df(spark, items, BENCHMARK_SCHEMA),
        shard_bytes=shard_bytes,
    ).collect()
    assert len(actual) == len(rows) and {row.finding for row in actual} == {"extra"}
    for row in actual:
        n_words, n_matched, spans, item_ids, contaminated = row.contamination
        positions = [i for start, end in spans for i in range(start, end)]
        assert (
            n_words,
            set(positions),
            item_ids,
            contaminated,
        ) == compute_expected_contamination(row.text, items)
        assert n_matched == len(positions) == len(set(positions))


def test_filtering_needs_no_shuffle_and_scans_once(spark):
    docs_df = make_documents_df(spark, [(1, "the answer is"), (2, "clean"), (3, None)])
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(1, "The answer")], BENCHMARK_SCHEMA)
    )
    assert (clean_df.schema, rows_of(clean_df, "doc_id")) == (
        docs_df.schema,
        [(2,), (3,)],
    )
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs_df = make_documents_df(spark, [(1, "some text")])
    assert drop_contaminated(docs_df, make_df(spark, [], BENCHMARK_SCHEMA)).count() == 1
