"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus folder. All but the last
preserve their input columns. See each stage's operator for how it handles nulls, duplicate rows
and empty tables.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from airtally.llm.corpus import read_corpus_table, read_training_labels
from airtally.llm.decontamination import drop_contaminated
from airtally.llm.documents import unique_column_name
from airtally.llm.near_duplicates import drop_near_duplicates
from airtally.llm.packing import pack_documents
from airtally.llm.queries import END_ID, TOKENIZER
from airtally.llm.storage import store
from airtally.llm.substring_dedup import remove_spans, repeated_spans
from airtally.llm.tokenizing import resolve_tokenizer_path
from airtally.llm.toxicity import fit_toxicity
from airtally.sources.scratch import release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a weakly supervised classifier on the documents and drop those it flags as toxic."""
    return fit_toxicity(docs, read_training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 50 or more words, and drop documents that become empty."""
    stats_col = unique_column_name(docs, "removed")
    was_modified = col(stats_col)["words"] > 0
    deduped = remove_spans(docs, repeated_spans(docs), stats_col).where(
        ~was_modified | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", when(was_modified, length("text")).otherwise(col("n_chars"))
        )
    return deduped.drop(stats_col)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences, encoding `ids` as little-endian uint16."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, id_type="<u2"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_text),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = store(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs
