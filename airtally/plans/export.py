"""Export report tables as delimited files."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from airtally.operators.display import as_published
from airtally.plans.report import ReportRun, write_reports
from airtally.session import run_concurrently
from airtally.sources.delimited import read_delimited, write_delimited
from airtally.sources.warehouse import Warehouse
from airtally.star import Star


def export_reports(star: Star, selections: DataFrame, export_dir: str) -> ReportRun:
    """Build the reports for the saved selections and export their tables to `export_dir`."""
    run = write_reports(
        star, selections, Warehouse.in_scratch(selections.sparkSession, "reports")
    )
    export_run(run, export_dir)
    return run


def export_run(run: ReportRun, export_dir: str) -> None:
    """Export each full report table in its published format to a new subdirectory of that name."""

    def export_table(name: str) -> None:
        write_delimited(
            as_published(name, run.output.read(name)), f"{export_dir}/{name}"
        )

    run_concurrently(
        run.output.spark, export_table, [table.name for table in run.tables]
    )


def read_exported_table(run: ReportRun, export_dir: str, name: str) -> DataFrame:
    """Read an exported table with its internal column names and each row's `line_position`."""
    table = run.output.read(name)
    published_schema = as_published(name, table).schema
    schema = StructType(
        [
            StructField(c, field.dataType)
            for c, field in zip(table.columns, published_schema)
        ]
    )
    return read_delimited(
        run.output.spark, f"{export_dir}/{name}", schema, "selection_id"
    )
