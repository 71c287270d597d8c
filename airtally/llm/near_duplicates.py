"""Near-duplicate document detection with HyperMinHash, verified on the full shingle sets."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, count, when

from airtally.llm import hyperminhash, linking
from airtally.llm.arrays import pack_rows, unpack_rows
from airtally.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    unique_column_name,
    join_document_results,
)
from airtally.llm.runtime import Columns, map_slices
from airtally.llm.storage import frees_scratch, store, store_aggregate
from airtally.llm.words import shingle_sets
from airtally.sources.scratch import release_materialized

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
FALSE_NEGATIVE_RATE = 5e-6


@frees_scratch
def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    *,
    miss_rate: float = FALSE_NEGATIVE_RATE,
    block_load: int = linking.BLOCK_LOAD,
) -> DataFrame:
    """Label each row with the smallest `doc_id` in its connected component of similar texts.

    Two texts are similar if their word shingle sets have a Jaccard similarity of at least
    `threshold`. Texts with identical sets are deduplicated first. The remaining sketches are
    bucketed by LSH banding, and pairs in a bucket are prefiltered by their collision-corrected
    estimate, then verified on the full sets. Banding misses a pair exactly at the threshold with
    probability at most `miss_rate`.

    Returns one row per input row: `doc_id`, `text_hash`, `n_shingles`, `component_id`, and `kept`,
    which is true where `doc_id` equals `component_id`.

    A text shorter than `shingle_words` is a single shingle, and long texts are not truncated. A
    null or blank text has no shingles and forms its own cluster. A row with a null id is never
    compared and is kept with a null component. Rows that share an id are evaluated separately by
    their text. Other columns are ignored. Empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    banding = linking.Banding.tuned(hyperminhash.NUM_BUCKETS, threshold, miss_rate)
    sketches = map_slices(
        texts,
        partial(_sketch, width=shingle_words, banding=banding),
        "doc_id long, text_hash long, size long, fingerprint binary, sketch binary,"
        " bands array<long>",
    )
    sketches = store(sketches, "sketches")
    is_comparable = col("doc_id").isNotNull() & (col("size") > 0)

    nodes = linking.deduplicate_sketches(sketches.where(is_comparable))
    candidates = linking.find_candidate_groups(
        nodes, threshold, partial(_screen, threshold=threshold), block_load
    )
    candidate_texts = texts.join(
        candidates.select(*ROW_KEY, "node"), ROW_KEY
    ).dropDuplicates(ROW_KEY)
    candidate_texts = store(candidate_texts.select("node", "text"), "candidate-texts")
    representatives = linking.find_cluster_representatives(
        candidates, candidate_texts, shingle_words, threshold, block_load
    )
    clusters = nodes.join(representatives, "fingerprint", "left").select(
        "fingerprint", coalesce("owner", "doc_id").alias("owner")
    )
    clusters = store(clusters, "classes")

    component_id = when(is_comparable, col("owner")).otherwise(col("doc_id"))
    labeled_docs = sketches.join(clusters, "fingerprint", "left").select(
        *ROW_KEY,
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
    return store(labeled_docs, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated. See `near_duplicate_classes` for details.
    """
    clusters = near_duplicate_classes(docs, shingle_words, threshold)
    duplicates = (
        clusters.groupBy(*ROW_KEY)
        .agg(bool_and("kept").alias("kept"), count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
    )
    duplicates = store_aggregate(duplicates.drop("rows"), "duplicates")
    release_materialized(clusters)
    result_column = unique_column_name(docs, "duplicate")
    labeled_docs = join_document_results(docs, duplicates, result_column)
    deduplicated = labeled_docs.where(col(result_column).isNull())
    if not duplicates.where("kept").isEmpty():
        deduplicated = deduplicated.union(
            labeled_docs.where(col(result_column)["kept"]).dropDuplicates(
                [result_column]
            )
        )
    return deduplicated.drop(result_column)


def _sketch(rows: pa.RecordBatch, width: int, banding: linking.Banding) -> Columns:
    sets = shingle_sets(rows["text"], width)
    registers = hyperminhash.compute_sketches(sets)
    return {
        **{name: rows[name] for name in ROW_KEY},
        "size": sets.sizes,
        "fingerprint": pack_rows(sets.fingerprints()),
        "sketch": pack_rows(registers),
        "bands": banding.keys(hyperminhash.densify(registers)),
    }


def _screen(
    rows: pa.RecordBatch, _tile: np.ndarray, threshold: float
) -> linking.PairPredicate:
    registers = unpack_rows(rows["sketch"], np.uint16)
    sizes = rows["size"].to_numpy()

    def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_sizes = sizes[left], sizes[right]
        estimate = hyperminhash.estimate_jaccard(
            registers[left], registers[right], *pair_sizes
        )
        return estimate >= hyperminhash.jaccard_lower_bound(threshold, *pair_sizes)

    return is_candidate_pair
