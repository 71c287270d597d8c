"""Tests for HyperMinHash, clustering and connected components against all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airtally.llm import hyperminhash
from airtally.llm.arrays import mix64
from airtally.llm.components import connected_components
from airtally.llm.linking import Banding, link_within_groups
from airtally.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from airtally.llm.words import ShingleSets, shingle_sets
from tests.builders import make_df
from tests.comparison import rows_of
from tests.llm.corpora import (
    cluster_by_brute_force,
    make_documents_df,
    replace_random_words,
    get_shingles,
    find_connected_components,
    words,
)


def make_sketch_pairs(n_shared, n_unique, n_pairs):
    """Sketch `n_pairs` pairs of sets with `n_shared` common and `n_unique` unique elements each."""
    hashes = mix64(np.arange(1, n_pairs * (n_shared + 2 * n_unique) + 1)).reshape(
        n_pairs, -1
    )
    sizes = np.full(n_pairs, n_shared + n_unique)
    sides = (hashes[:, : n_shared + n_unique], hashes[:, n_unique:])
    left, right = (
        hyperminhash.compute_sketches(ShingleSets(np.sort(s).ravel(), sizes))
        for s in sides
    )
    return left, right, sizes


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abAÉé\0\x1f\xa0 \t\n\x0b", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    actual = shingle_sets(pa.array(texts), width)
    expected = [get_shingles(text, width) for text in texts]
    assert actual.sizes.tolist() == [len(shingles) for shingles in expected]
    assert len(set(actual.hashes.tolist())) == len(set().union(*expected))
    assert len(np.unique(actual.fingerprints(), axis=0)) == len(
        set(map(frozenset, expected))
    )


@pytest.mark.parametrize("scale", [1, 5, 50])
def test_pairs_at_threshold_share_lsh_band_and_pass_prefilter(scale):
    left, right, sizes = make_sketch_pairs(34 * scale, 3 * scale, 2000)
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(0.85, abs=0.003)
    assert (estimates >= hyperminhash.jaccard_lower_bound(0.85, sizes, sizes)).all()
    banding = Banding.tuned(hyperminhash.NUM_BUCKETS, 0.85, 5e-6)
    a, b = (
        np.array(banding.keys(hyperminhash.densify(s)).to_pylist())
        for s in (left, right)
    )
    assert (a == b).any(axis=1).all()
    assert (a == b).mean() == pytest.approx(0.85**banding.rows, abs=0.02)


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right, sizes = make_sketch_pairs(0, 600, 10_000)
    observed = ((left == right) & (left > 0)).sum()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes).sum(), rel=0.2
    )


def test_banding_rejects_unsupported_thresholds():
    for threshold in (0, 0.01, 1.5):
        with pytest.raises(ValueError):
            Banding.tuned(96, threshold, 1e-6)


@pytest.mark.parametrize("block_load", [400, 12])
def test_clusters_match_all_pairs_comparison(spark, block_load):
    rng = random.Random(block_load)
    base, variant, boilerplate, long_doc = (
        words(rng, count) for count in (150, 150, 60, 150_000)
    )
    texts = [replace_random_words(rng, base, rng.randrange(6)) for _ in range(120)]
    for _ in range(40):
        texts.append(variant := replace_random_words(rng, variant, 3))
    texts += [boilerplate + words(rng, rng.randrange(2, 15)) for _ in range(60)]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 100),
        *(words(rng, count) for count in range(1, 9)),
    ]
    at_threshold = words(rng, 22)
    texts += [at_threshold, at_threshold[:19], at_threshold[4:]]
    texts = [" ".join(text) for text in texts] + [
        "Two Words",
        " two\n\twords ",
        "É",
        "é",
    ] * 3
    rng.shuffle(texts)
    rows = list(enumerate([*texts, None, None, "", " \n"], start=-5))

    doc_shingles = {doc_id: get_shingles(text, 3) for doc_id, text in rows}
    cluster_ids = cluster_by_brute_force(
        {k: set(map(hash, v)) for k, v in doc_shingles.items()}, 85
    )
    clusters_df = near_duplicate_classes(
        make_documents_df(spark, rows), 3, 0.85, block_load=block_load
    )
    assert rows_of(clusters_df.drop("text_hash")) == [
        (
            doc_id,
            len(doc_shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    ]


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "other"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert rows_of(deduplicated_df, "doc_id", "text", "duplicate") == [
        (*row, "extra")
        for row in [(None, "a b"), (1, "a b"), (2, "other"), (3, None), (4, None)]
    ]


@pytest.mark.parametrize("only_to_original", [False, True])
def test_large_group_of_variants_needs_linear_number_of_comparisons(
    spark, only_to_original
):
    n_comparisons = spark.sparkContext.accumulator(0)

    def make_comparator(rows, tile_ids):
        def are_linked(left, right):
            n_comparisons.add(len(left))
            return (
                (node_ids[left] == 77)
                | (node_ids[right] == 77)
                | (not only_to_original)
            )

        assert np.bincount(tile_ids).max() < 200
        node_ids = rows["node"].to_numpy()
        return are_linked

    members_df = spark.range(5000).selectExpr(
        "0L group", "id node", "1 load", "int(id = 77) crowds"
    )
    components_df = link_within_groups(
        members_df, members_df.select("node"), make_comparator, block_load=100
    )
    assert rows_of(components_df.groupBy("component").count(), "count") == [(5000,)]
    assert n_comparisons.value < (30 if only_to_original else 2) * 5000


@pytest.mark.parametrize("edges_per_task", [10**6, 150])
def test_connected_components_handles_chains_stars_and_self_loops(
    spark, edges_per_task
):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 900)
    edges = [
        *zip(nodes[:500], nodes[1:500]),
        *((nodes[500], leaf) for leaf in nodes[500:800]),
    ]
    edges += [*zip(nodes[800::2], nodes[801::2])] * 2
    actual = dict(
        rows_of(
            connected_components(
                make_df(spark, edges, "a long, b long"), edges_per_task
            )
        )
    )
    assert find_connected_components(
        nodes, actual.items()
    ) == find_connected_components(nodes, edges)
    assert len(set(actual.values())) == 52
