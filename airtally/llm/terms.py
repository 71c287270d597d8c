"""Extract terms and select those that discriminate one class of texts from the rest.

A term is a lowercase word, or a stem such as `abus*` that matches all words with that prefix.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log

from airtally.llm.arrays import count_pairs, concat_ranges, find_run_starts
from airtally.llm.runtime import Columns, map_slices, map_stream
from airtally.llm.storage import frees_scratch, store

STEM_LENGTHS = range(3, 8)
MAX_TERMS = 5000

# A selected term must meet the minimum precision and log-likelihood ratio against the base rate,
# and rank among the top terms of at least two positive texts.
_MIN_PRECISION = 0.7
_MIN_EVIDENCE = 12
_TOP_TERMS_PER_TEXT = 2

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class BagOfWords:
    """Sparse word counts: entry `i` is a word that occurs `counts[i]` times in text `rows[i]`."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        cleaned = [
            text.translate(_SEPARATORS_TO_SPACES)
            for text in normalized.cast(pa.binary()).to_pylist()
        ]
        words = pc.ascii_split_whitespace(
            pa.array(cleaned, pa.binary()).view(pa.string())
        )
        encoded = words.flatten().dictionary_encode()
        self._spellings = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        is_nonempty = pc.binary_length(self._spellings).to_numpy()[word_ids] > 0
        row_indices = words.value_parent_indices().to_numpy()[is_nonempty]
        self.lengths = np.bincount(row_indices, minlength=len(texts))
        self.rows, self._words, self.counts = count_pairs(
            row_indices, word_ids[is_nonempty]
        )

    def matches(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching (entry, term) pairs as two parallel arrays of indices."""
        terms_by_length: dict[int | None, dict[str, int]] = {None: {}}
        for term_id, term in enumerate(terms):
            length = len(term) - 1 if term.endswith("*") else None
            terms_by_length.setdefault(length, {})[term.removesuffix("*")] = term_id
        entry_indices, term_ids = [], []
        for length, term_to_id in terms_by_length.items():
            positions = pc.index_in(
                self._forms(length), pa.array(term_to_id, pa.string())
            )
            positions = positions.fill_null(-1).to_numpy()[self._words]
            entry_indices.append(np.flatnonzero(positions >= 0))
            term_ids.append(
                np.array(list(term_to_id.values()), np.int64)[positions[positions >= 0]]
            )
        return np.concatenate(entry_indices), np.concatenate(term_ids)

    def tallies(self, targets: np.ndarray) -> Iterator[Columns]:
        """Yield the entry count and target sum for each term. The term `*` holds the totals."""
        entry_counts = np.bincount(self._words, minlength=len(self._spellings))
        target_sums = np.bincount(self._words, targets[self.rows], len(self._spellings))
        yield {"term": self._spellings, "entries": entry_counts, "hits": target_sums}
        word_lengths = pc.utf8_length(self._spellings).to_numpy()
        for length in (0, *STEM_LENGTHS):
            length_mask = word_lengths >= length
            stems = self._forms(length).filter(length_mask).dictionary_encode()
            stem_ids = stems.indices.to_numpy()
            yield {
                "term": pc.binary_join_element_wise(stems.dictionary, "*", ""),
                "entries": np.bincount(stem_ids, entry_counts[length_mask]),
                "hits": np.bincount(stem_ids, target_sums[length_mask]),
            }

    def _forms(self, prefix_length: int | None) -> pa.Array:
        if prefix_length is None:
            return self._spellings
        return pc.utf8_slice_codeunits(self._spellings, 0, prefix_length)


@frees_scratch
def telling_terms(sample: DataFrame, max_terms: int = MAX_TERMS) -> list[str]:
    """Return up to `max_terms` terms from `text` that predict a high `target` (0 to 1), sorted.

    Every rare word in a heavily duplicated text is correlated with that text's target. Each text
    therefore contributes only its top-ranked terms, which excludes terms that merely co-occur with
    the predictive ones.
    """
    counts = map_stream(
        sample, _count_terms, "term string, entries double, hits double"
    )
    totals = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("entries", "hits"))
    )
    is_total = col("term") == "*"
    is_precise = (col("hits") >= 2) & (col("hits") >= _MIN_PRECISION * col("entries"))
    totals = store(totals.where(is_total | is_precise), "term-counts")
    overall = totals.where(is_total).first()
    if not overall or not 0 < overall.hits < overall.entries:
        return []

    base_rate = overall.hits / overall.entries
    precision = col("hits") / col("entries")
    negative_term = coalesce(
        (1 - precision) * log((1 - precision) / (1 - base_rate)), lit(0)
    )
    llr = F.round(
        col("entries") * (precision * log(precision / base_rate) + negative_term), 3
    )
    ranked = totals.where(llr >= _MIN_EVIDENCE).orderBy(
        llr.desc(), col("term").endswith("*"), F.length("term").desc(), "term"
    )
    candidates = [row.term for row in ranked.take(max_terms)]

    select_top_terms = partial(_select_top_candidates, candidates=candidates)
    top_terms = map_slices(
        sample.where("target >= 0.5"), select_top_terms, "term string"
    )
    return sorted(
        row.term
        for row in top_terms.groupBy("term").count().where("count > 1").collect()
    )


def _count_terms(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slices:
        yield from BagOfWords(batch["text"]).tallies(batch["target"].to_numpy())


def _select_top_candidates(rows: pa.RecordBatch, candidates: list[str]) -> Columns:
    """Select the highest-ranked candidate for each word, then keep the top ones for each text."""
    bags = BagOfWords(rows["text"])
    entry_indices, term_ids, _ = count_pairs(*bags.matches(candidates))
    best_matches = find_run_starts(entry_indices)
    row_indices, term_ids, _ = count_pairs(
        bags.rows[entry_indices[best_matches]], term_ids[best_matches]
    )
    ranks = concat_ranges(0, np.bincount(row_indices))
    return {
        "term": [
            candidates[term_id] for term_id in term_ids[ranks < _TOP_TERMS_PER_TEXT]
        ]
    }
