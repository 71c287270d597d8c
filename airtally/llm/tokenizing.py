"""Two-stage tokenization, applied once per distinct word rather than once per occurrence.

A tokenizer first splits text into pre-tokens, then splits each pre-token into subwords independently
of its context. Both stages use the rules of the `tokenizers` library, so the ids match its output.
"""

import os
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airtally.llm.arrays import counts_to_offsets, concat_ranges, sum_runs
from airtally.sources.filesystem import StoragePath

# Words are deduplicated within a buffer of this size. A larger one saves work but uses more memory.
STRETCH_BYTES = 16 << 20
_WORDS_PER_STEP = 512

# Latin, Greek and Cyrillic letters, and the most common trailing punctuation.
_COMMON_LETTERS = [letter for letter in map(chr, range(0x500)) if letter.isalpha()]
_COMMON_MARKS = ".,;:!?"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{name}"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `tokenizers` JSON file from a local path or any URL Spark can read."""
    is_url = re.match(r"[a-z][a-z0-9+.-]+:/", path)
    definition = (
        StoragePath(spark, path).read_text()
        if is_url
        else Path(path).read_text("utf-8")
    )
    load_tokenizer(definition)
    return spark.sparkContext.broadcast(definition)


@dataclass(frozen=True)
class Lists:
    """A ragged integer array, stored as flat `values` with offsets in `bounds`."""

    values: np.ndarray
    bounds: np.ndarray

    def substitute(self, parts: "Lists") -> "Lists":
        """Replace each value `i` with the elements of list `i` in `parts`."""
        starts = parts.bounds[self.values]
        counts = parts.bounds[self.values + 1] - starts
        return Lists(
            parts.values[concat_ranges(starts, counts)],
            counts_to_offsets(sum_runs(counts, self.bounds)),
        )


class SplitTokenizer:
    """Produces the ids of `encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        added_tokens = tokenizer.get_added_tokens_decoder()
        for token in added_tokens.values():
            is_context_dependent = token.lstrip or token.rstrip or token.single_word
            if is_context_dependent or (token.normalized and tokenizer.normalizer):
                raise ValueError(
                    f"The added token {token.content!r} depends on its context"
                )
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        # Prefix added tokens with a sentinel so they cannot collide with plain-text pre-tokens.
        self._added = {
            f"\0 {token.content}": token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(
            (token.content for token in added_tokens.values()), key=len, reverse=True
        )
        alternation = "|".join(map(re.escape, longest_first)) or "(?!)"
        self._added_pattern = re.compile(f"({alternation})")

        probe = f" It's  2 words,{string.whitespace}!? " + "x".join(string.whitespace)
        per_word_pre_tokens = [
            pre_token for word in probe.split() for pre_token in self.pre_tokens(word)
        ]
        self._ignores_spaces = per_word_pre_tokens == self.pre_tokens(
            probe
        ) and not re.search(r"\s", alternation)
        self._spellings = self._simple_spellings() if self._ignores_spaces else {}
        if any(set(token) <= set(self._spellings) for token in longest_first):
            self._spellings = {}

    def pre_tokens(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""
        result = []
        for i, segment in enumerate(self._added_pattern.split(text)):
            if i % 2:
                result.append(f"\0 {segment}")
            elif segment:
                result += self._split(segment)
        return result

    def pieces(self, pre_token: str) -> list[int]:
        """Return the token ids for a single pre-token."""
        if pre_token in self._added:
            return [self._added[pre_token]]
        return [token.id for token in self._model.tokenize(pre_token)]

    def pieces_of(self, pre_tokens: pa.Array) -> Lists:
        """Return the token ids for each pre-token."""
        ids, counts = [np.empty(0, np.uint32)], []
        for batch in _iter_string_batches(pre_tokens):
            batch_ids = list(map(self.pieces, batch))
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts += map(len, batch_ids)
        return Lists(np.concatenate(ids), counts_to_offsets(np.array(counts, np.int64)))

    def read(
        self, slices: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, Iterator[tuple[pa.RecordBatch, Lists]]]]:
        """Pre-tokenize the `text` column, buffering about `STRETCH_BYTES` of batches at a time.

        For each buffer, yield its distinct pre-tokens and an iterator over its batches. Each batch
        is paired with its texts, encoded as lists of indices into those pre-tokens.
        """
        batches, words, buffered_bytes = [], [], 0
        for batch in slices:
            batches.append(batch.drop_columns("text"))
            words.append(self._words(batch["text"]))
            buffered_bytes += batch.nbytes
            if buffered_bytes >= STRETCH_BYTES:
                yield self._read_stretch(batches, words)
                batches, words, buffered_bytes = [], [], 0
        if batches:
            yield self._read_stretch(batches, words)

    def _read_stretch(
        self, batches: list[pa.RecordBatch], words: list[pa.ListArray]
    ) -> tuple[pa.Array, Iterator[tuple[pa.RecordBatch, Lists]]]:
        # Every text has at least one (possibly empty) word, so dictionary encoding drops no chunks.
        encoded_chunks = (
            pa.chunked_array([batch_words.flatten() for batch_words in words])
            .dictionary_encode()
            .chunks
        )
        encoded_texts = [
            Lists(chunk.indices.to_numpy(), batch_words.offsets.to_numpy())
            for chunk, batch_words in zip(encoded_chunks, words, strict=True)
        ]
        words.clear()
        word_pre_tokens = self._pre_tokens_of(encoded_chunks[0].dictionary)
        pre_tokens = word_pre_tokens.flatten().dictionary_encode()
        indices_by_word = Lists(
            pre_tokens.indices.to_numpy(), word_pre_tokens.offsets.to_numpy()
        )
        return pre_tokens.dictionary, zip(
            batches, (texts.substitute(indices_by_word) for texts in encoded_texts)
        )

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Split on whitespace if that preserves the pre-tokens; otherwise treat a text as one word."""
        if self._ignores_spaces:
            return pc.ascii_split_whitespace(texts)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)

    def _pre_tokens_of(self, words: pa.Array) -> pa.ListArray:
        """Pre-tokenize each word.

        Words made of letters and at most one trailing punctuation mark take a fast path that uses
        a character translation table.
        """
        letters = "".join(filter(str.isalpha, self._spellings))
        pattern = f"^[{letters}]+[{_COMMON_MARKS}]?$"
        is_simple = np.zeros(len(words), bool)
        if letters:
            is_simple = pc.match_substring_regex(words, pattern).to_numpy(
                zero_copy_only=False
            )
        translation_table = str.maketrans({**self._spellings, "\n": "\n"})
        chunks = []
        for batch in _iter_string_batches(words.filter(is_simple)):
            normalized = pc.split_pattern(
                ["\n".join(batch).translate(translation_table)], "\n"
            ).flatten()
            chunks.append(pc.split_pattern(normalized, " "))
        for batch in _iter_string_batches(words.filter(~is_simple)):
            chunks.append(pa.array(map(self.pre_tokens, batch), pa.list_(pa.string())))
        simple_ranks = np.cumsum(is_simple)
        positions = np.where(
            is_simple, simple_ranks, simple_ranks[-1] + np.cumsum(~is_simple)
        )
        return pa.concat_arrays(chunks).take(positions - 1)

    def _simple_spellings(self) -> dict[str, str]:
        """Map each letter to its normalized form, if that is the same at any position in a word.

        Trailing punctuation is prefixed with a space because it forms a separate pre-token.
        """
        if any(self.pre_tokens(f"a{mark}") != ["a", mark] for mark in _COMMON_MARKS):
            return {}
        char_map = {mark: f" {mark}" for mark in _COMMON_MARKS}
        for letter in _COMMON_LETTERS:
            normalized = "".join(self.pre_tokens(letter))
            probe_pre_tokens = self.pre_tokens(f"{letter}a{letter}{letter}a{letter}")
            if normalized and probe_pre_tokens == [
                f"{normalized}a{normalized}{normalized}a{normalized}"
            ]:
                char_map[letter] = normalized
        return char_map

    def _split(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._splitter is None:
            return [text]
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]


@lru_cache(maxsize=1)
def load_tokenizer(definition: str) -> SplitTokenizer:
    """Build a tokenizer from its JSON definition, cached per process."""
    return SplitTokenizer(definition)


def _iter_string_batches(strings: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(strings), _WORDS_PER_STEP):
        yield strings.slice(start, _WORDS_PER_STEP).to_numpy(
            zero_copy_only=False
        ).tolist()
