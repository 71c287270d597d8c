"""Helpers for document tables, which must have an integer `doc_id` and a string `text`.

Ids may be null or duplicated, so results are joined back on both the id and a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from airtally.operators.joins import fits_broadcast

ROW_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the row key and text to avoid name collisions with temporary columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        sanitize_text("text"),
    )


def sanitize_text(name: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD in a text column."""
    return make_valid_utf8(coalesce(name, lit(""))).alias(name)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_document_results(
    docs: DataFrame, results: DataFrame, output_col: str
) -> DataFrame:
    """Left join `results` to the documents as the struct column `output_col`, null if unmatched.

    `results` is narrow and has one row per row key. It is broadcast if its stored size allows.
    Otherwise a shuffle hash join is used, so the texts are shuffled but never sorted.
    """
    nested_results = results.select(struct("*").alias(output_col))
    result = col(output_col)
    join_condition = result["doc_id"].eqNullSafe(col("doc_id").cast("long")) & (
        result["text_hash"] == xxhash64("text")
    )
    join_hint = "broadcast" if fits_broadcast(results) else "shuffle_hash"
    return docs.join(nested_results.hint(join_hint), join_condition, "left")
