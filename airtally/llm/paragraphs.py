"""Find near-duplicates of paragraphs from earlier documents, using MinHash LSH."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from airtally.llm import linking
from airtally.llm.arrays import counts_to_offsets, mix64, pack_rows, unpack_rows
from airtally.llm.documents import ROW_KEY
from airtally.llm.runtime import Columns, map_slices
from airtally.llm.storage import store
from airtally.llm.words import ShingleSets, Words

NUM_PERMUTATIONS = 96
_PREFILTER_STDDEVS = 4.5
_MULTIPLIERS = mix64(np.arange(1, NUM_PERMUTATIONS + 1)).astype(np.uint32) | 1


@dataclass(frozen=True)
class ParagraphSearch:
    """Stages of near-duplicate detection. A paragraph is a line of at least `min_words` words."""

    min_words: int
    shingle_words: int
    threshold: float
    banding: linking.Banding
    block_load: int

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Return one row per paragraph with its span and the MinHash sketch of its shingles."""
        schema = (
            "doc_id long, text_hash long, start int, end int, size long, fingerprint binary,"
            " sketch binary, bands array<long>"
        )
        return store(map_slices(texts, self._sketch, schema), "paragraphs")

    def candidates(self, nodes: DataFrame) -> DataFrame:
        """Return the distinct paragraphs that need a full-text comparison."""
        return linking.find_candidate_groups(
            nodes, self.threshold, self._screen, self.block_load
        )

    def repeats(
        self,
        sketches: DataFrame,
        nodes: DataFrame,
        candidates: DataFrame,
        candidate_texts: DataFrame,
    ) -> DataFrame:
        """Return the spans of paragraphs whose cluster includes a document with a smaller id."""
        representatives = linking.find_cluster_representatives(
            candidates,
            candidate_texts,
            self.shingle_words,
            self.threshold,
            self.block_load,
        )
        clusters = nodes.join(representatives, "fingerprint", "left").select(
            "fingerprint", coalesce("owner", "doc_id").alias("owner")
        )
        labeled_paragraphs = sketches.join(
            store(clusters, "paragraph-owners"), "fingerprint"
        )
        return labeled_paragraphs.where("doc_id > owner").select(
            *ROW_KEY, "start", "end"
        )

    def _sketch(self, rows: pa.RecordBatch) -> Columns:
        words = Words(rows["text"])
        line_starts, word_counts = words.lines()
        line_starts = line_starts[word_counts >= self.min_words]
        word_counts = word_counts[word_counts >= self.min_words]
        sets = words.shingle_sets(line_starts, word_counts, self.shingle_words)
        minhashes = _compute_minhashes(sets)
        row_ids, start, end = words.locate(line_starts, word_counts)
        return {
            **{name: rows[name].take(row_ids) for name in ROW_KEY},
            "start": start,
            "end": end,
            "size": sets.sizes,
            "fingerprint": pack_rows(sets.fingerprints()),
            "sketch": pack_rows(minhashes.astype(np.uint8)),
            "bands": self.banding.keys(minhashes),
        }

    def _screen(self, rows: pa.RecordBatch, _tile: np.ndarray) -> linking.PairPredicate:
        """Build a prefilter that rejects pairs with far fewer MinHash matches than expected.

        Only the low byte of each MinHash value is stored and compared.
        """
        sketches = unpack_rows(rows["sketch"], np.uint8)
        expected_matches = NUM_PERMUTATIONS * self.threshold
        min_matches = expected_matches - _PREFILTER_STDDEVS * math.sqrt(
            expected_matches * (1 - self.threshold)
        )
        return (
            lambda left, right: (sketches[left] == sketches[right]).sum(axis=1)
            >= min_matches
        )


def _compute_minhashes(sets: ShingleSets) -> np.ndarray:
    """Compute the MinHash signature of each non-empty set.

    The hashes are already random, so multiplying by an odd factor is an adequate permutation.
    """
    hashes = sets.hashes.astype(np.uint32)
    starts = counts_to_offsets(sets.sizes)[:-1]
    return np.stack(
        [np.minimum.reduceat(hashes * factor, starts) for factor in _MULTIPLIERS], 1
    )
