"""Predefined jobs that each apply one operator to an entire table in a corpus directory."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, length, sha2, size

from airtally.llm import toxicity
from airtally.llm.corpus import is_held_out, read_corpus_table, read_training_labels
from airtally.llm.decontamination import with_contamination
from airtally.llm.html_extraction import fit_block_classifier, with_main_text
from airtally.llm.near_duplicates import near_duplicate_classes
from airtally.llm.packing import pack_documents
from airtally.llm.permutation_index import build_index
from airtally.llm.substring_dedup import remove_spans, repeated_spans
from airtally.llm.token_counts import count_tokens
from airtally.llm.tokenizing import resolve_tokenizer_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
TOKEN_LIMIT = 2048


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page and its length in code points."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    extracted = with_main_text(pages, fit_block_classifier(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return model.with_scores(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return near_duplicate_classes(docs, shingle_words=3, threshold=0.85).drop(
        "text_hash"
    )


def packing_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 4,096-token sequences."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER), END_ID, id_type=None
    ).drop("ids")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents with more than 2,048 tokens."""
    counts = count_tokens(
        read_corpus_table(spark, sf_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return build_index(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark text and hash the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    contamination = with_contamination(docs, benchmark).select(
        "doc_id", "contamination.*"
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already occur in an earlier document from each text."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_spans(docs, repeated_spans(docs)).select(
        "doc_id",
        "text",
        col("removed.words").alias("removed_words"),
        size("removed.spans").cast("long").alias("removed_spans"),
    )


_ASCII_LOWER = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
words AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS s
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS w FROM benchmark),
windows AS (
    SELECT item, w[i:i + 12] AS run
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 12, 1) + 1)) AS i FROM items WHERE len(w) > 0)
),
split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents),
runs AS (
    SELECT doc_id, i, list(word) OVER (text ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split)
    WINDOW text AS (PARTITION BY doc_id ORDER BY i)
),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + width)) AS hit
    FROM (
        SELECT doc_id, i, width, run[1:width] AS run
        FROM runs, (SELECT DISTINCT len(run) AS width FROM windows) WHERE len(run) >= width
    ) JOIN windows USING (run)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM split) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
