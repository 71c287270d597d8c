"""Run Arrow and NumPy code on executors over size-limited slices of record batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.sources.filesystem import StoragePath
from airtally.sources.scratch import create_scratch_folder

Columns = dict[str, object]

# NumPy's working arrays are about 20x the text size, so this keeps them near the CPU cache size.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
# Keep batches small: both the JVM and Python buffer several times the batch size per core.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "2m"

_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_package_upload_lock = Lock()


def map_stream(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through `transform` in whole-row slices of about `SLICE_BYTES`."""
    prepare_workers(df.sparkSession)
    arrow_schema = arrow_layout(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(
            chunk for batch in batches for chunk in _split_batch(batch)
        ):
            yield to_record_batch(columns, arrow_schema)
        # Workers are reused and would otherwise retain their peak memory across later jobs.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, transform: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like `map_stream`, but apply `transform` to each slice independently."""
    return map_stream(df, lambda slices: map(transform, slices), schema)


def row_function(
    spark: SparkSession,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *inputs: Column,
) -> Column:
    """Compute a struct column from `inputs` with an Arrow UDF.

    `transform` must return one output row per input row.
    """
    prepare_workers(spark)
    arrow_schema = arrow_layout(schema)

    def run(rows: pa.Array) -> pa.Array:
        slices = _split_batch(pa.RecordBatch.from_struct_array(rows))
        results = [
            to_record_batch(transform(chunk), arrow_schema).to_struct_array()
            for chunk in slices
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    return arrow_udf(run, schema)(struct(*inputs))


def arrow_layout(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch of `arrow_schema` from named lists, NumPy arrays or Arrow arrays."""
    arrays = []
    for field in arrow_schema:
        values = columns[field.name]
        is_arrow = isinstance(values, pa.Array)
        arrays.append(
            values.cast(field.type) if is_arrow else pa.array(values, field.type)
        )
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def prepare_workers(spark: SparkSession) -> None:
    """Configure a session to run this package's code on its executors.

    Uploads the package once per Spark context, unless it was already submitted as an archive. Also
    limits the Arrow batch size, unless the session has set it explicitly.
    """
    spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_SIZE))
    package_dir = Path(__file__).parents[1]
    with _package_upload_lock:
        if package_dir.is_dir() and spark.sparkContext not in _contexts_with_package:
            zip_path = (
                StoragePath(spark, create_scratch_folder(spark, "code"))
                / "airtally-sources.zip"
            )
            zip_path.create(_build_package_archive(package_dir))
            spark.sparkContext.addPyFile(str(zip_path))
            _contexts_with_package.add(spark.sparkContext)


def _build_package_archive(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if column.type in (pa.string(), pa.binary()):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)
