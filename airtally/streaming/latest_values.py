"""Maintain the latest value of every corrected measurement from a stream of filings.

Filings can arrive arbitrarily late, so no watermark could bound a state store. The stored latest
filings act as the state: each keeps its filing time, so upserts are idempotent and order-independent.

The table is merge-on-read. A batch writes only its own latest filing per key, so its cost does not
grow with the job's history. Readers merge recent batches into the compacted values. Run
`compact_values` as often as the read workload requires.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.functions.predicates import in_years
from airtally.operators.corrections import (
    upsert_filings,
    get_latest_filings,
    get_valid_filings,
    collect_distinct_years,
)
from airtally.schemas import MEASUREMENT_KEY
from airtally.sources.star_store import replace_fact_years
from airtally.sources.warehouse import Snapshot, Warehouse
from airtally.streaming.runner import start

RECENT_TABLE = "recent_values"
COMPACTED_TABLE = "settled_values"

_LAST_COMPACTED_BATCH_KEY = "last_settled_batch"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def start_latest_values(
    late_records: DataFrame, target: Warehouse, *, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid filing per key from a stream of late records into the target."""
    filings = get_valid_filings(late_records)
    target.declare(COMPACTED_TABLE, filings.schema)
    writer = filings.writeStream.foreachBatch(partial(upsert_batch, target))
    return start(writer, str(target.root), "latest_values", interval)


def upsert_batch(target: Warehouse, filings: DataFrame, batch_id: int) -> None:
    """Write a batch's latest filing per key. Duplicates from a replay are removed on read."""
    writer = (
        get_latest_filings(filings)
        .write.mode("append")
        .option(_SUCCESS_MARKER_SETTING, True)
    )
    writer.parquet(f"{target.root}/{RECENT_TABLE}/{batch_id}")


def latest_values(target: Warehouse) -> DataFrame:
    """Return the latest value and its source `record_id` for each measurement key."""
    snapshot = target.snapshot()
    latest_filings = snapshot.read(COMPACTED_TABLE)
    if batch_ids := _list_uncompacted_batches(target, snapshot):
        latest_filings = upsert_filings(
            latest_filings, _read_latest_filings(snapshot, batch_ids)
        )
    return latest_filings.select(*MEASUREMENT_KEY, "value", "record_id")


def compact_values(target: Warehouse) -> list[int]:
    """Merge recent batches into the compacted table and return the rewritten years.

    Safe to call while the stream is running.
    """
    with target.revise() as revision:
        batch_ids = _list_uncompacted_batches(target, revision.base)
        if not batch_ids:
            return []
        updates = _read_latest_filings(revision.base, batch_ids)
        existing = revision.read(COMPACTED_TABLE).where(
            in_years(collect_distinct_years(updates))
        )
        revision.notes[_LAST_COMPACTED_BATCH_KEY] = batch_ids[-1]
        return replace_fact_years(
            revision, get_latest_filings(existing.unionByName(updates)), COMPACTED_TABLE
        )


def list_compacted_folders(target: Warehouse) -> list[str]:
    """List the folders of compacted batches, which readers no longer need."""
    last_compacted = target.snapshot().notes.get(_LAST_COMPACTED_BATCH_KEY, -1)
    return [
        f"{target.root}/{RECENT_TABLE}/{batch}"
        for batch in _list_batch_ids(target)
        if batch <= last_compacted
    ]


def _list_batch_ids(target: Warehouse) -> list[int]:
    return sorted(
        int(name) for name in (target.root / RECENT_TABLE).names() if name.isdigit()
    )


def _list_uncompacted_batches(target: Warehouse, snapshot: Snapshot) -> list[int]:
    """List complete, uncompacted batches. Writes are sequential, so only the last can be partial."""
    batch_ids = [
        batch
        for batch in _list_batch_ids(target)
        if batch > snapshot.notes.get(_LAST_COMPACTED_BATCH_KEY, -1)
    ]
    if (
        batch_ids
        and not (target.root / f"{RECENT_TABLE}/{batch_ids[-1]}/_SUCCESS").exists()
    ):
        batch_ids.pop()
    return batch_ids


def _read_latest_filings(snapshot: Snapshot, batch_ids: list[int]) -> DataFrame:
    folders = [f"{snapshot.root}/{RECENT_TABLE}/{batch}" for batch in batch_ids]
    reader = snapshot.spark.read.schema(snapshot.read(COMPACTED_TABLE).schema)
    return get_latest_filings(reader.parquet(*folders))
