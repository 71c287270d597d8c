"""Load, check and report annual air-pollutant returns."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airtally.operators import catalogs, display
from airtally.operators.dimensions import without_fanout
from airtally.operators.selection import LEVELS, REGION, Selection
from airtally.plans import update
from airtally.plans.export import export_run
from airtally.plans.load import (
    READ_RETRIES,
    Release,
    UnparseableValueError,
    load_release,
)
from airtally.plans.quarantine import quarantine_exports
from airtally.plans.report import (
    HEADLINE_TABLE,
    write_default_report,
    write_report,
    write_reports,
    write_stored_reports,
)
from airtally.plans.stored_view import StoredView, read_stored_label_lookup
from airtally.plans.summary import store_summary
from airtally.plans.validate import validate_folder
from airtally.queries.directory import QUERY_REGISTRY
from airtally.schemas import (
    LATE_SCHEMA,
    RECORD_FIELDS,
    RELEASE_SCHEMA,
    SELECTION_SCHEMA,
)
from airtally.session import build_session
from airtally.sources.delimited import write_delimited
from airtally.sources.exports import SEPARATOR, ExportFormat
from airtally.sources.star_store import shallow_clone_source_star, open_star
from airtally.sources.warehouse import MissingTableError, Warehouse
from airtally.streaming import ingest, intake, latest_values, region_totals
from airtally.streaming.runner import read_record_stream

Arguments = argparse.Namespace

_TABLES_HELP = "a warehouse, or a flat folder of stored tables"


class UnknownLabelsError(LookupError):
    """None of the labels chosen for a filter exists, so the filter would keep everything."""


_EXPECTED_ERRORS = (
    AnalysisException,
    MissingTableError,
    UnknownLabelsError,
    UnparseableValueError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    try:
        arguments.run(build_session(arguments.master), arguments)
    except _EXPECTED_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Replace a warehouse's star tables by those of a release."""
    summary = load_release(
        _read_release(spark, arguments),
        Warehouse(spark, arguments.warehouse),
        strict=not arguments.lenient,
        validate=arguments.validate,
        retries=arguments.retries,
    )
    _print_json(summary.as_dict())


def _reload(spark: SparkSession, arguments: Arguments) -> None:
    """Replace only the recent years of a warehouse by those of a release."""
    warehouse = Warehouse(spark, arguments.warehouse)
    release = _read_release(spark, arguments)
    _print_json(
        {
            "replaced_years": update.reload_recent_years(
                warehouse, release, arguments.since
            )
        }
    )


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Apply late and corrected returns to a warehouse."""
    late = spark.read.schema(LATE_SCHEMA).parquet(arguments.input)
    years = update.apply_late_records(Warehouse(spark, arguments.warehouse), late)
    _print_json({"rewritten_years": years})


def _publish(spark: SparkSession, arguments: Arguments) -> None:
    """Apply late returns to a warehouse and its report summary, and validate the result."""
    late = spark.read.schema(LATE_SCHEMA).parquet(arguments.input)
    done = update.publish_late_returns(Warehouse(spark, arguments.warehouse), late)
    _print_json(
        {"rewritten_years": done.years, "validation": done.validation.as_dict()}
    )


def _adopt(spark: SparkSession, arguments: Arguments) -> None:
    """Start a warehouse from a flat folder of stored tables, without copying them."""
    shallow_clone_source_star(Warehouse(spark, arguments.warehouse), arguments.input)


def _quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Store the lines and records of export files that a load would lose."""
    form = ExportFormat(arguments.separator, arguments.field_count)
    _print_json(
        quarantine_exports(arguments.input, Warehouse(spark, arguments.output), form)
    )


def _validate(spark: SparkSession, arguments: Arguments) -> None:
    """Check the sizes, columns and keys of the star tables."""
    _print_json(validate_folder(spark, arguments.tables).as_dict())


def _options(spark: SparkSession, arguments: Arguments) -> None:
    """List what a report can be filtered by."""
    star = open_star(spark, arguments.tables)
    _print_table(catalogs.facet_values(star).orderBy("facet", "position"))
    _print_table(catalogs.substance_options(star).orderBy("position"))
    _print_table(catalogs.code_options(star).orderBy("position"))


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Write the report for the given filters, for saved selections, or else for the defaults."""
    output = Warehouse(spark, arguments.output)
    saved = arguments.saved and spark.read.schema(SELECTION_SCHEMA).parquet(
        arguments.saved
    )
    if arguments.stored:
        stored = Warehouse(spark, arguments.tables)
        selection = _parse_selection(
            arguments, lambda: read_stored_label_lookup(stored.snapshot())
        )
        run = write_stored_reports(stored, saved or selection or Selection(), output)
    else:
        whole = open_star(spark, arguments.tables)
        star = without_fanout(whole) if arguments.count_once else whole
        if saved:
            run = write_reports(star, saved, output)
        elif selection := _parse_selection(
            arguments, lambda: catalogs.label_lookup(whole)
        ):
            run = write_report(star, selection, output)
        else:
            selection, run = write_default_report(star, output)
            _print_json(asdict(selection))
    if arguments.export:
        export_run(run, arguments.export)
    if run.tables:
        _print_table(run.output.read(HEADLINE_TABLE).orderBy("selection_id"))
    _print_table(run.contents().orderBy("selection_id", "result"))


def _refresh_view(spark: SparkSession, arguments: Arguments) -> None:
    """Rebuild the stored report view and its label tables."""
    StoredView(arguments.tables, Warehouse(spark, arguments.output)).refresh()


def _summarize(spark: SparkSession, arguments: Arguments) -> None:
    """Store the summary from which reports are answered without reading the facts."""
    store_summary(
        open_star(spark, arguments.tables), Warehouse(spark, arguments.output)
    )


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a ready-made query and print its first rows."""
    query = QUERY_REGISTRY[arguments.name]
    takes_target = "target" in inspect.signature(query).parameters
    result = query(
        spark,
        arguments.tables,
        **({"target": arguments.output} if takes_target else {}),
    )
    if arguments.output:
        result = Warehouse(spark, arguments.output).store(arguments.name, result)
    _print_table(result, arguments.rows)


def _show(spark: SparkSession, arguments: Arguments) -> None:
    """Print the first rows of a table, or list the tables."""
    snapshot = Warehouse(spark, arguments.warehouse).snapshot()
    if not arguments.table:
        _print_json({"version": snapshot.version, "tables": sorted(snapshot.tables)})
        return
    arrange = display.as_published if arguments.headers else display.in_display_order
    _print_table(
        arrange(arguments.table, snapshot.read(arguments.table)), arguments.rows
    )


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """Write a whole table to a new folder of delimited files, in display order and form."""
    table = Warehouse(spark, arguments.warehouse).read(arguments.table)
    write_delimited(display.as_published(arguments.table, table), arguments.output)


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a Spark SQL statement on the tables of a warehouse."""
    Warehouse(spark, arguments.warehouse).snapshot().register_views()
    _print_table(spark.sql(arguments.statement), arguments.rows)


def _unused(spark: SparkSession, arguments: Arguments) -> None:
    """List the folders of a warehouse that its latest version does not need."""
    warehouse = Warehouse(spark, arguments.warehouse)
    _print_json(
        [*warehouse.unused_folders(), *latest_values.list_compacted_folders(warehouse)]
    )


def _watch_exports(spark: SparkSession, arguments: Arguments) -> None:
    """Append the clean facts of export files as they arrive."""
    inbox, target = arguments.input, arguments.output
    ingest.start_file_ingest(
        spark, inbox, target, interval=arguments.every
    ).awaitTermination()


def _watch_totals(spark: SparkSession, arguments: Arguments) -> None:
    """Keep region totals current as the Parquet files of a release arrive."""
    records = read_record_stream(spark, arguments.input, RELEASE_SCHEMA)
    locations = open_star(spark, arguments.tables).locations
    region_totals.start_region_totals(
        records, locations, Warehouse(spark, arguments.output), interval=arguments.every
    ).awaitTermination()


def _watch_corrections(spark: SparkSession, arguments: Arguments) -> None:
    """Keep the latest value of each measurement as late returns arrive."""
    late = read_record_stream(spark, arguments.input, LATE_SCHEMA)
    target = Warehouse(spark, arguments.output)
    latest_values.start_latest_values(
        late, target, interval=arguments.every
    ).awaitTermination()


def _corrections(spark: SparkSession, arguments: Arguments) -> None:
    """Print the first of the latest values that watch-corrections keeps."""
    _print_table(
        latest_values.latest_values(Warehouse(spark, arguments.warehouse)),
        arguments.rows,
    )


def _settle_corrections(spark: SparkSession, arguments: Arguments) -> None:
    """Fold the batches that watch-corrections has stored into one table, for faster reads."""
    years = latest_values.compact_values(Warehouse(spark, arguments.warehouse))
    _print_json({"rewritten_years": years})


def _watch_intake(spark: SparkSession, arguments: Arguments) -> None:
    """Count late returns per day and cleaning outcome as they arrive."""
    late = read_record_stream(spark, arguments.input, LATE_SCHEMA)
    target = Warehouse(spark, arguments.output)
    intake.start_daily_intake(late, target, interval=arguments.every).awaitTermination()


def _read_release(spark: SparkSession, arguments: Arguments) -> Release:
    if arguments.parquet:
        return Release.from_parquet(spark, arguments.input)
    form = ExportFormat(
        arguments.separator, arguments.field_count, arguments.multi_line
    )
    return Release.from_exports(spark, arguments.input, form)


def _parse_selection(
    arguments: Arguments, label_lookup: Callable[[], DataFrame]
) -> Selection | None:
    """The selection that the filter options spell, or None if none was given."""
    lists = (
        "years",
        "regions",
        "substances",
        "codes",
        "substance_labels",
        "code_labels",
    )
    if not any(getattr(arguments, name) for name in ("section", "level", *lists)):
        return None

    def keys_of(kind: str, labels: Sequence[str]) -> list[str]:
        keys = (
            catalogs.resolve_labels_from_lookup(label_lookup(), kind, labels)
            if labels
            else []
        )
        if labels and not keys:
            raise UnknownLabelsError(f"No {kind} has any of the labels {list(labels)}")
        return keys

    substances = keys_of("substance", arguments.substance_labels)
    codes = keys_of("code", arguments.code_labels)
    return Selection(
        section=arguments.section,
        years=arguments.years,
        level=arguments.level or REGION,
        regions=arguments.regions,
        substances=[*arguments.substances, *substances],
        codes=[*arguments.codes, *codes],
    )


def _print_json(content: object) -> None:
    print(json.dumps(content, indent=2, ensure_ascii=False))


def _print_table(table: DataFrame, rows: int | None = None) -> None:
    """Print the first `rows` rows as a grid, or else all rows with tabs between. No text is cut."""
    if rows is not None:
        table.show(rows, truncate=False)
        return
    print(*table.columns, sep="\t")
    for row in table.toLocalIterator():
        print(*("" if cell is None else cell for cell in row), sep="\t")
    print()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for positional in positionals:
            added.add_argument(
                positional, help=_TABLES_HELP if positional == "tables" else None
            )
        return added

    load = command(_load, "input", "warehouse")
    reload = command(_reload, "input", "warehouse")
    for reading in (load, reload, command(_quarantine, "input", "output")):
        reading.add_argument("--separator", default=SEPARATOR)
        reading.add_argument("--field-count", type=int, default=len(RECORD_FIELDS))
    for loading in (load, reload):
        loading.add_argument(
            "--multi-line", action="store_true", help="allow quoted line breaks"
        )
        loading.add_argument(
            "--parquet", action="store_true", help="input is Parquet, not text"
        )
    load.add_argument(
        "--lenient", action="store_true", help="drop unparseable values, not fail"
    )
    load.add_argument("--validate", action=argparse.BooleanOptionalAction, default=True)
    load.add_argument("--retries", type=int, default=READ_RETRIES)
    reload.add_argument(
        "--since", type=int, required=True, help="the first year to replace"
    )
    command(_merge, "input", "warehouse")
    command(_publish, "input", "warehouse")
    command(_adopt, "input", "warehouse")
    command(_validate, "tables")
    command(_options, "tables")

    report = command(_report, "tables", "output")
    report.add_argument("--section")
    report.add_argument("--level", choices=LEVELS)
    report.add_argument("--years", nargs="+", type=int, default=())
    for option in (
        "--regions",
        "--substances",
        "--codes",
        "--substance-labels",
        "--code-labels",
    ):
        report.add_argument(option, nargs="+", default=())
    report.add_argument("--saved", metavar="PATH", help="a Parquet table of selections")
    report.add_argument(
        "--export", metavar="FOLDER", help="also deliver the tables as text files"
    )
    source = report.add_mutually_exclusive_group()
    source.add_argument(
        "--count-once", action="store_true", help="let no join repeat a fact"
    )
    source.add_argument(
        "--stored", action="store_true", help="read only a stored summary or view"
    )
    command(_refresh_view, "tables", "output")
    command(_summarize, "tables", "output")

    show = command(_show, "warehouse")
    sql = command(_sql, "warehouse", "statement")
    show.add_argument("table", nargs="?")
    show.add_argument(
        "--headers", action="store_true", help="use the Russian column headers"
    )
    query = command(_query, "tables")
    query.add_argument(
        "name", choices=sorted(QUERY_REGISTRY), metavar="name", help="%(choices)s"
    )
    query.add_argument("--output", help="a warehouse to store the whole result in")
    for printing in (show, sql, query, command(_corrections, "warehouse")):
        printing.add_argument("--rows", type=int, default=20)
    command(_export, "warehouse", "table", "output")
    command(_unused, "warehouse")
    command(_settle_corrections, "warehouse")

    for watching in (
        command(_watch_exports, "input", "output"),
        command(_watch_totals, "input", "tables", "output"),
        command(_watch_corrections, "input", "output"),
        command(_watch_intake, "input", "output"),
    ):
        watching.add_argument(
            "--every", help="such as '1 minute'; default: catch up and stop"
        )
    return parser
