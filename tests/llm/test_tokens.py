"""Tests for token counts and packing against the tokenizer library and naive bin packing."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtally.llm import tokenizing
from airtally.llm.packing import (
    assemble_sequences,
    pack_documents,
    place_pieces,
    plan_slots,
)
from airtally.llm.token_counts import count_tokens
from airtally.llm.tokenizing import SplitTokenizer, resolve_tokenizer_path
from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpora import make_documents_df, words

WORD_PIECES = "word_bpe_49k.json"
BYTE_PIECES = "byte_bpe_50k.json"
TEXTS = [
    None,
    "",
    " \n\t",
    "It's 2024, and they'LL say: \"don't!\"",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "ΟΔΟΣ İstanbul cafe\u0301 \u0301 no\xa0break\u2003wide\x85next\x1cfile \0 日本語 👩\u200d💻",
    "x" * 30_000,
    " ".join(words(random.Random(0), 40_000)),
    *["the same words"] * 30,
]
FRAGMENTS = [
    *"aAΣİé\u0301 \n\xa0\u2028\x1c'1!<😀",
    "'s",
    "the",
    "<|endoftext|>",
    "<|EndOfText|>",
]


@cache
def both_tokenizers(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), SplitTokenizer(tokenizer_json)


def encode_token_ids(text, name=WORD_PIECES):
    return both_tokenizers(name)[0].encode(text or "", add_special_tokens=False).ids


def compute_best_fit_bin_sizes(lengths, capacity):
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in bin_sizes if size + length <= capacity]:
            bin_sizes[bin_sizes.index(max(candidates))] += length
        else:
            bin_sizes.append(length)
    return sorted(bin_sizes)


def get_contiguous_bin_sizes(placements):
    bin_sizes = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == bin_sizes[sequence_id]
        bin_sizes[sequence_id] += length
    return sorted(bin_sizes.values())


@pytest.mark.parametrize("name", [WORD_PIECES, BYTE_PIECES])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=5)
)
def test_tokenizing_by_distinct_words_matches_library_ids(name, texts):
    _, tokenizer = both_tokenizers(name)
    ((pre_tokens, batch_group),) = tokenizer.read(
        pa.record_batch({"text": [text]}) for text in texts
    )
    subword_ids = tokenizer.pieces_of(pre_tokens)
    actual = [
        indices.substitute(subword_ids).values.tolist() for _, indices in batch_group
    ]
    assert actual == [encode_token_ids(text, name) for text in texts]


def test_tokenizing_random_unicode_words_matches_library_ids():
    rng = random.Random(0)
    letters = [char for char in map(chr, range(0x600)) if char.isalpha()]
    text = " ".join(
        "".join(rng.choices(letters, k=3)) + rng.choice(" .,!'") for _ in range(30_000)
    )
    _, tokenizer = both_tokenizers(WORD_PIECES)
    ((pre_tokens, ((_, indices),)),) = tokenizer.read(
        [pa.record_batch({"text": [text]})]
    )
    assert indices.substitute(
        tokenizer.pieces_of(pre_tokens)
    ).values.tolist() == encode_token_ids(text)


def test_large_partition_is_read_in_bounded_batch_groups(monkeypatch):
    monkeypatch.setattr(tokenizing, "STRETCH_BYTES", 100)
    batches = (pa.record_batch({"text": [f"{letter} " * 30]}) for letter in "abcde")
    batch_groups = both_tokenizers(WORD_PIECES)[1].read(batches)
    assert [pre_tokens.to_pylist() for pre_tokens, _ in batch_groups] == [
        ["a", "b"],
        ["c", "d"],
        ["e"],
    ]


@pytest.mark.parametrize(
    ("name", "broadcast"), [(WORD_PIECES, 10**6), (WORD_PIECES, 0), (BYTE_PIECES, 20)]
)
def test_token_counts_match_library_for_any_broadcast_limit(spark, name, broadcast):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, "same id, other text")]
    counts_df = count_tokens(
        make_documents_df(spark, rows + rows[:6]),
        resolve_tokenizer_path(name),
        broadcast,
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(encode_token_ids(text, name)))
            for doc_id, text in rows
        ],
    )


def test_empty_input_returns_no_token_counts(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_PIECES)
        ).collect()
        == []
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    placements, ranks = [], defaultdict(list)
    for slots in plan_slots(Counter(lengths), 24):
        ranks[slots.length] += range(slots.first_rank, slots.end_rank)
        for i in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(i, slots.per_sequence)
            offset = slots.first_offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
    assert ranks == {
        length: list(range(count)) for length, count in Counter(lengths).items()
    }
    assert get_contiguous_bin_sizes(placements) == compute_best_fit_bin_sizes(
        lengths, 24
    )


def test_packing_plan_stays_small_for_trillions_of_chunks():
    rng = random.Random(0)
    assert (
        len(plan_slots({n: rng.randrange(10**9) + 1 for n in range(1, 4097)}, 4096))
        < 50_000
    )


def test_skewed_chunk_lengths_are_ranked_without_gaps(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id DIV 2 AS id", "if(id % 3 = 0, id % 50 + 1, 7) length"
    )
    placements = rows_of(
        place_pieces(chunks_df, ["id"], 50), "sequence_id", "offset", "length"
    )
    assert get_contiguous_bin_sizes(placements) == compute_best_fit_bin_sizes(
        [length for *_, length in placements], 50
    )
    assert len(placements) == 6000


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "a " * 63), (-1, "a " * 64)]
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(WORD_PIECES),
        1,
        capacity=64,
    )
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4")
        for s in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()

    actual = Counter()
    for chunk in chunks:
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        assert (chunk.ids_crc32, chunk.start) == (zlib.crc32(ids), 64 * chunk.piece)
        actual[(chunk.doc_id, chunk.start, *ids.tolist())] += 1
    encoded = [(doc_id, [*encode_token_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, i, *ids[i : i + 64])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 64)
    )
    bin_sizes = get_contiguous_bin_sizes(
        (chunk.sequence_id, chunk.offset, chunk.length) for chunk in chunks
    )
    assert bin_sizes == compute_best_fit_bin_sizes(
        [chunk.length for chunk in chunks], 64
    )
