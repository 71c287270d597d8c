"""Read corpus tables from a flat folder that stores each table as `<name>.parquet`.

benchmark      item_id, text
conversations  conv_id, turn, role, text
documents      doc_id, text, lang, source, n_chars
embeddings     vec_id, embedding
labels         doc_id, toxic
pages          page_id, url, html
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from airtally.sources.tables import table_path

NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table using the schema stored in its Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Check whether `doc_id` is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, folder, "labels").where(~is_held_out())
