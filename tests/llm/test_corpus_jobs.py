"""Tests for the built-in jobs and the pipeline, using the sample tables and a synthetic corpus."""

import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from airtally.llm import queries
from airtally.llm.corpus import read_corpus_table
from airtally.llm.tokenizing import resolve_tokenizer_path
from airtally.sources.tables import table_path
from tests.builders import write_parquet
from tests.comparison import assert_rows_equal
from tests.llm.corpora import replace_random_words, words

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, toxic int",
}


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        write_parquet(
            table_path(folder, name), tables.get(name, ()), StructType.fromDDL(schema)
        )
    return str(folder)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["near duplicates", "contamination"],
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(sample_folder, name)}'"
            )
        expected = connection.sql(sql)
        result_df = query(spark, sample_folder)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_toxicity_is_predicted_for_held_out_documents(spark, sample_folder):
    scores_df = queries.toxicity_scores(spark, sample_folder).where("held_out")
    labeled_pdf = scores_df.join(
        read_corpus_table(spark, sample_folder, "labels"), "doc_id"
    ).toPandas()
    true_positives = (labeled_pdf.predicted & labeled_pdf.toxic).sum()
    assert (
        2 * true_positives / (labeled_pdf.predicted.sum() + labeled_pdf.toxic.sum())
        >= 0.9
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    first, second, unique_words, item_words = (
        words(rng, count) for count in (200, 90, 30, 20)
    )
    texts = {
        1: first,
        2: second,
        3: [*words(rng, 20), "you", "pathetic", "idiot"],
        4: replace_random_words(rng, first, 2),
        5: unique_words + second[10:70],
        6: first[20:100],
        7: words(rng, 50) + item_words,
        8: [],
    }
    documents = [
        (doc_id, " ".join(text), "en", None, 0) for doc_id, text in texts.items()
    ]
    folder = write_corpus(
        tmp_path, documents=[*documents, (9,)], benchmark=[(1, " ".join(item_words))]
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u2").tolist() for row in chunks} == {
        doc_id: [*tokenizer.encode(" ".join(text)).ids, queries.END_ID]
        for doc_id, text in {1: first, 2: second, 5: unique_words, 8: [], 9: []}.items()
    }


def test_every_stage_handles_empty_input(spark, tmp_path):
    folder = write_corpus(tmp_path)
    docs_df = read_corpus_table(spark, folder, "documents")
    results = [stage(spark, docs_df, folder) for _, stage in corpus_pipeline.STAGES]
    assert [df.collect() for df in results] == [[]] * 5
    assert [df.dtypes for df in results[:-1]] == [docs_df.dtypes] * 4
