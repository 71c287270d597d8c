"""Token counting that tokenizes each distinct pre-token in the corpus only once."""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2, octet_length

from airtally.llm.arrays import count_pairs, counts_to_run_ids, sum_runs
from airtally.llm.documents import ROW_KEY, select_keyed_texts
from airtally.llm.runtime import Columns, map_slices, map_stream
from airtally.llm.storage import store
from airtally.llm.tokenizing import load_tokenizer, broadcast_tokenizer

BROADCAST_PRE_TOKENS = 400_000
_MAX_BROADCAST_PRE_TOKEN_BYTES = 48


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_pre_tokens: int = BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Count the tokens in each document's full text without materializing its token ids.

    The first pass finds the distinct pre-tokens and computes the subword count of each once. The
    second pass joins those counts to per-document pre-token frequencies and sums them. The join is
    split to handle skew: up to `broadcast_pre_tokens` of the most frequent pre-tokens, including
    all hot keys, use a map-side broadcast lookup, and the long tail uses a shuffle join.

    Returns `doc_id`, `n_bytes` (UTF-8) and `n_tokens`. No BOS or EOS token is added, and a special
    token inside a text counts as one token. Null text is treated as empty, and a null id is treated
    as a regular id. Rows are deduplicated on id and text. Other columns are ignored, and empty
    input produces empty output.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts = select_keyed_texts(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    vocabulary = store(_build_vocabulary(texts, tokenizer), "pre-tokens")
    frequent = spark.sparkContext.broadcast(
        _collect_most_frequent(vocabulary, broadcast_pre_tokens)
    )

    partial_counts = map_stream(
        texts,
        partial(_count_frequent_tokens, tokenizer=tokenizer, frequent=frequent),
        "doc_id long, text_hash long, n_bytes long, n_tokens long,"
        " rest array<struct<pre_token: string, frequency: long>>",
    )
    partial_counts = store(partial_counts.dropDuplicates(ROW_KEY), "frequencies")
    long_tail_counts = (
        partial_counts.select(*ROW_KEY, inline("rest"))
        .join(vocabulary.select("pre_token", "pieces"), "pre_token")
        .select(*ROW_KEY, (col("frequency") * col("pieces")).alias("n_tokens"))
    )
    return (
        partial_counts.drop("rest")
        .unionByName(long_tail_counts, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        .drop("text_hash")
    )


def _build_vocabulary(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `frequency` and subword count (`pieces`)."""

    def count_pre_tokens(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for pre_tokens, batches in load_tokenizer(tokenizer.value).read(slices):
            counts = (
                np.bincount(indices.values, minlength=len(pre_tokens))
                for _, indices in batches
            )
            yield {"pre_token": pre_tokens, "frequency": sum(counts)}

    def count_subwords(batch: pa.RecordBatch) -> Columns:
        tokenize = load_tokenizer(tokenizer.value).pieces
        counts = [
            len(tokenize(pre_token))
            for pre_token in batch["pre_token"].to_numpy(zero_copy_only=False)
        ]
        return {
            "pre_token": batch["pre_token"],
            "frequency": batch["frequency"],
            "pieces": counts,
        }

    partial_counts = map_stream(
        texts.select("text"), count_pre_tokens, "pre_token string, frequency long"
    )
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_slices(
        frequencies, count_subwords, "pre_token string, frequency long, pieces long"
    )


def _collect_most_frequent(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect up to `limit` frequent short pre-tokens, using a histogram cutoff to avoid a sort."""
    bucket = floor(4 * log2("frequency")).alias("level")
    candidates = vocabulary.where(
        octet_length("pre_token") <= _MAX_BROADCAST_PRE_TOKEN_BYTES
    )
    histogram = sorted(candidates.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    top_buckets = [
        row.level for row, total in zip(histogram, running_totals) if total <= limit
    ]
    return (
        candidates.where(bucket.isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_frequent_tokens(
    slices: Iterator[pa.RecordBatch], tokenizer: Broadcast, frequent: Broadcast
) -> Iterator[Columns]:
    lookup = frequent.value
    for pre_tokens, batches in load_tokenizer(tokenizer.value).read(slices):
        matches = lookup["pieces"].take(pc.index_in(pre_tokens, lookup["pre_token"]))
        subword_counts = matches.fill_null(0).to_numpy()
        is_unmatched = matches.is_null().to_numpy()
        for batch, texts in batches:
            row_idx, pre_token_idx, frequencies = count_pairs(
                counts_to_run_ids(np.diff(texts.bounds)), texts.values
            )
            is_rare = is_unmatched[pre_token_idx]
            row_range = np.arange(batch.num_rows + 1)
            rare_entries = pa.StructArray.from_arrays(
                [pre_tokens.take(pre_token_idx[is_rare]), frequencies[is_rare]],
                ["pre_token", "frequency"],
            )
            yield {
                **{name: batch[name] for name in batch.column_names},
                "n_tokens": sum_runs(
                    frequencies * subword_counts[pre_token_idx],
                    row_idx.searchsorted(row_range),
                ),
                "rest": pa.ListArray.from_arrays(
                    row_idx[is_rare].searchsorted(row_range), rare_entries
                ),
            }
