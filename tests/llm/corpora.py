"""Synthetic test corpora and naive reference implementations for checking the operators."""

import random
from collections.abc import Hashable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = "score size node group kept text_hash start length n_tokens finding repeats duplicate"


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    df = make_df(spark, rows, "doc_id long, text string")
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES.split()}
    )


def words(rng: random.Random, count: int) -> list[str]:
    """Generate mostly unique random words, some longer than eight bytes and some non-ASCII."""
    suffixes = ("", "", "é", "-of-some-length")
    return [f"w{rng.randrange(10**6)}{rng.choice(suffixes)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: list[str], count: int
) -> list[str]:
    """Return a copy of `original` with `count` randomly chosen words replaced."""
    modified = list(original)
    for index, word in zip(rng.sample(range(len(modified)), count), words(rng, count)):
        modified[index] = word
    return modified


def get_shingles(text: str | None, width: int) -> set[tuple]:
    """Return the set of word shingles in a text."""
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(
    sets: Mapping[Hashable, set], threshold_percent: int
) -> dict:
    """Return the connected components of all pairs that meet the Jaccard similarity threshold."""
    edges = (
        (a, b)
        for a, left in sets.items()
        for b, right in sets.items()
        if a < b
        and left
        and 100 * len(left & right) >= threshold_percent * len(left | right)
    )
    return find_connected_components(sets, edges)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
