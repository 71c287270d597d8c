"""Tests for paragraph and substring deduplication against a brute-force reference."""

import random
import re

import pytest

from airtally.llm.substring_dedup import remove_spans, repeated_spans
from tests.builders import make_df
from tests.llm.corpora import (
    cluster_by_brute_force,
    make_documents_df,
    replace_random_words,
    get_physical_plan,
    get_shingles,
    words,
)


def compute_expected_deduplicated_words(texts):
    first_seen, paragraphs, removed = {}, {}, set()
    for doc_id, text in sorted(texts.items()):
        tokens = text.encode().lower().split()
        for start in range(len(tokens) - 49):
            if (
                first_seen.setdefault(tuple(tokens[start : start + 50]), doc_id)
                < doc_id
            ):
                removed.update((doc_id, i) for i in range(start, start + 50))
        start = 0
        for line in text.split("\n"):
            end = start + len(line.split())
            if end - start >= 50:
                paragraphs[doc_id, start, end] = get_shingles(line, 5)
            start = end
    for (doc_id, start, end), (first_doc_id, *_) in cluster_by_brute_force(
        paragraphs, 80
    ).items():
        removed.update((doc_id, i) for i in range(start, end) if first_doc_id < doc_id)
    return {
        doc_id: [
            word for i, word in enumerate(text.split()) if (doc_id, i) not in removed
        ]
        for doc_id, text in texts.items()
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    long_passage, paragraph, short_passage, single_doc_passage = (
        words(rng, count) for count in (200, 150, 49, 60)
    )

    def make_text(*parts):
        return "".join(
            word + rng.choice(" " * 30 + "\n\t") for part in parts for word in part
        )

    corpus = [
        "Opening.\n" + " ".join(paragraph),
        "Before.\n"
        + " ".join(w if i % 49 else "x" for i, w in enumerate(paragraph))
        + "\nAfter.",
        " ".join(paragraph).upper().replace("É", "é"),
        make_text(single_doc_passage, single_doc_passage),
        make_text(["same"] * 400),
        make_text(words(rng, 5), ["same"] * 70, words(rng, 5)),
        make_text(words(rng, 60_000), long_passage, words(rng, 60_000)),
        "",
    ]
    for _ in range(60):
        start = rng.randrange(150)
        excerpt = long_passage[start : start + rng.randrange(45, 120)]
        corpus.insert(
            6,
            make_text(
                words(rng, rng.randrange(40)), excerpt, words(rng, rng.randrange(40))
            ),
        )
    corpus += [
        make_text(words(rng, 20), short_passage, words(rng, 20)) for _ in range(5)
    ]
    corpus += [
        f"Own line.\n{' '.join(replace_random_words(rng, paragraph, rng.randrange(6)))}"
        for _ in range(40)
    ]
    return dict(enumerate(corpus))


@pytest.fixture(scope="module")
def cleaned(spark, texts):
    edge_case_rows = [(None, texts[0]), (-1, None), (1, texts[1]), (3, texts[3])]
    docs_df = make_documents_df(spark, [*texts.items(), *edge_case_rows])
    return remove_spans(docs_df, repeated_spans(docs_df, block_load=15)).collect()


def test_removes_exactly_the_duplicated_words(texts, cleaned):
    expected = compute_expected_deduplicated_words(texts)
    for row in (row for row in cleaned if row.doc_id in texts):
        assert row.text.split() == expected[row.doc_id]
        assert row.removed.words == len(texts[row.doc_id].split()) - len(
            expected[row.doc_id]
        )
        assert row.removed.words or row.text == texts[row.doc_id]


def test_removes_near_duplicate_paragraph_without_exact_ngram_match(cleaned):
    assert [row.text for row in cleaned if row.doc_id == 1] == ["Before.\nAfter."] * 2


def test_spans_match_removed_byte_ranges(texts, cleaned):
    for row in (row for row in cleaned if row.doc_id in texts):
        original = bytearray(texts[row.doc_id].encode())
        for start, end in reversed(row.removed.spans):
            assert re.fullmatch(rb"\S.*\S", original[start:end], re.DOTALL)
            del original[start:end]
        assert original.decode().split() == row.text.split()


def test_preserves_edge_case_rows_and_extra_columns(texts, cleaned):
    assert len(cleaned) == len(texts) + 4
    assert {row.doc_id: row.text for row in cleaned if row.doc_id not in texts} == {
        None: texts[0],
        -1: None,
    }
    assert {(row.repeats, row.start, row.node) for row in cleaned} == {("extra",) * 3}


def test_filtering_result_does_not_reevaluate_udf(spark):
    schema = "doc_id long, text_hash long, spans array<struct<start: int, end: int>>"
    result_df = remove_spans(
        make_documents_df(spark, [(1, "text")]), make_df(spark, [(2, 0, [])], schema)
    )
    assert (
        get_physical_plan(result_df.where("text != ''")).count("ArrowEvalPython") == 1
    )
