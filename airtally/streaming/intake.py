"""Monitor late filings with daily record counts by cleaning outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, floor, lit, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.cleaning import classify_records
from airtally.sources.warehouse import Warehouse
from airtally.streaming.runner import large_state, start
from airtally.streaming.running_totals import RunningTotals

TABLE = "daily_intake"

_KEYS = ("filed_on", "outcome")
_SECONDS_PER_DAY = 86400


def start_daily_intake(
    late_records: DataFrame,
    target: Warehouse,
    *,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate on `record_id` and count records by outcome and the UTC date of `filed_at`.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state retains every ID.
    """
    epoch_day = floor(unix_seconds("filed_at") / _SECONDS_PER_DAY).cast("int")
    records = classify_records(late_records).withColumn(
        "filed_on", date_from_unix_date(epoch_day)
    )
    deduplicated = records.select("record_id", *_KEYS).dropDuplicates(["record_id"])
    counts = deduplicated.select(*_KEYS, lit(1).cast("long").alias("record_count"))

    target.declare(TABLE, counts.schema)
    totals = RunningTotals(target, TABLE, _KEYS)
    writer = counts.writeStream.foreachBatch(totals.add)
    with large_state(late_records.sparkSession, state_partitions):
        return start(writer, str(target.root), TABLE, interval)
