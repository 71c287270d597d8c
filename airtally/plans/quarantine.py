"""Quarantine the export data that a load would drop, so the data provider can correct it."""

from pyspark.sql.functions import col, count

from airtally.operators.cleaning import rejected_records
from airtally.operators.profiling import find_field_count_errors
from airtally.schemas import RECORD_FIELDS
from airtally.sources.exports import (
    STANDARD_FORMAT,
    ExportFormat,
    find_export_lines,
    read_exports,
)
from airtally.sources.warehouse import Warehouse

MALFORMED_LINES = "malformed_lines"
REJECTED_RECORDS = "rejected_records"


def quarantine_exports(
    input_path: str, target: Warehouse, export_format: ExportFormat = STANDARD_FORMAT
) -> dict[str, int]:
    """Write the malformed lines and rejected records, and return their counts by error type."""
    is_malformed = export_format.fields_in("line_text") != export_format.field_count
    malformed_lines = find_export_lines(target.spark, input_path, is_malformed).where(
        col("line_no") > 1
    )
    records = read_exports(target.spark, input_path, export_format).select(
        "file_name", *RECORD_FIELDS
    )
    with target.revise() as revision:
        revision.write(
            MALFORMED_LINES, find_field_count_errors(malformed_lines, export_format)
        )
        revision.write(REJECTED_RECORDS, rejected_records(records))
    line_errors = target.read(MALFORMED_LINES).select("problem")
    rejection_reasons = target.read(REJECTED_RECORDS).select("reason")
    return dict(
        line_errors.union(rejection_reasons)
        .groupBy("problem")
        .agg(count("*"))
        .collect()
    )
