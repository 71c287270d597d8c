"""Maintain yearly totals per region and substance from a stream of release records.

The stored table is the only state, so each micro-batch runs as a batch job in which adaptive query
execution can split skewed territories. Records are aggregated only after the region join:
pre-aggregating by territory would barely reduce the row count, whereas the number of regional
totals does not grow with the batch size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, IntegerType, LongType

from airtally.functions.predicates import all_not_null
from airtally.operators.cleaning import clean_records
from airtally.operators.dimensions import territory_regions
from airtally.operators.joins import with_hash_join_hint
from airtally.operators.view import filter_reportable
from airtally.schemas import text_schema
from airtally.sources.scratch import materialize
from airtally.sources.warehouse import Warehouse
from airtally.streaming.runner import start
from airtally.streaming.running_totals import RunningTotals

TABLE = "region_totals"

_KEYS = ("section", "year", "region", "substance")
_SCHEMA = text_schema(
    *_KEYS,
    "row_count",
    "tonnes",
    year=IntegerType(),
    row_count=LongType(),
    tonnes=DoubleType()
)
_TERRITORY_KEYS = ("section", "year", "oktmo_code", "substance")


def start_region_totals(
    records: DataFrame,
    locations: DataFrame,
    target: Warehouse,
    *,
    interval: str | None = None
) -> StreamingQuery:
    """Add a stream of raw records to the totals, counting each once under its territory's region."""
    regions = materialize(territory_regions(locations), "regions")
    measurements = (
        filter_reportable(clean_records(records))
        .where(all_not_null("year"))
        .select(
            *_TERRITORY_KEYS, lit(1).alias("row_count"), col("value").alias("tonnes")
        )
    )
    target.declare(TABLE, _SCHEMA)
    totals = RunningTotals(target, TABLE, _KEYS)
    writer = measurements.writeStream.foreachBatch(
        lambda batch_df, batch_id: totals.add(
            _join_regions(batch_df, regions), batch_id
        )
    )
    return start(writer, str(target.root), TABLE, interval)


def _join_regions(batch_df: DataFrame, regions: DataFrame) -> DataFrame:
    return batch_df.join(with_hash_join_hint(regions), "oktmo_code", "left").drop(
        "oktmo_code"
    )
