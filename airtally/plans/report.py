"""Report job: write only the tables that apply to each selection.

All selections are processed in one batch. The facts are read once, and each table type is one Spark
job regardless of the number of selections.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    lit,
    when,
)

from airtally.functions.measures import exact_sum
from airtally.functions.predicates import all_of
from airtally.operators import reports
from airtally.operators.catalogs import default_selection, substance_labels
from airtally.operators.scopes import CellScope, Scope, StarScope, SummaryScope
from airtally.operators.selection import (
    DISTRICT,
    REGION,
    SHAPE_FLAGS,
    Selection,
    apply_selection,
)
from airtally.operators.view import MEASURES
from airtally.plans.stored_view import read_stored_rows
from airtally.plans.summary import SUBSTANCE_LABELS
from airtally.session import run_concurrently
from airtally.sources.warehouse import Snapshot, Warehouse
from airtally.star import Star

log = logging.getLogger(__name__)

HEADLINE_TABLE = "selection_kpis"
STATUS_TABLE = "selection_status"


@dataclass(frozen=True)
class ReportTable:
    """A report table definition and the `SHAPE_FLAGS` values that enable it.

    Empty tables are included in the report unless `needs_rows` is set.
    """

    name: str
    build: Callable[[CellScope], DataFrame]
    flags: dict[str, bool] = field(default_factory=dict)
    needs_rows: bool = False

    def is_called_for(self) -> Column:
        """Return a predicate matching the rows of selections that this table applies to."""
        return all_of(col(flag) == expected for flag, expected in self.flags.items())

    def suits(self, shape_flags: Row) -> bool:
        """Return whether this table applies to a selection with the given flags."""
        return all(
            shape_flags[flag] == expected for flag, expected in self.flags.items()
        )


def report_tables(labels: DataFrame) -> list[ReportTable]:
    """Return all table definitions. `labels` supplies substance labels for `year_over_year`."""
    by_region = {"by_region": True}
    by_district = {"by_region": False}
    single_year = {"several_years": False}
    multi_year = {"several_years": True}
    with_codes = {"with_codes": True}
    return [
        ReportTable(HEADLINE_TABLE, reports.headline_figures),
        ReportTable(
            "stats_by_substance",
            partial(_build_statistics_table, key="substance_display"),
            needs_rows=True,
        ),
        ReportTable(
            "stats_by_code",
            partial(_build_statistics_table, key="code"),
            with_codes,
            needs_rows=True,
        ),
        ReportTable("region_totals", reports.region_totals, by_region),
        ReportTable(
            "detail_by_region", partial(_build_detail_table, level=REGION), by_region
        ),
        ReportTable("top_districts", reports.top_districts, by_district),
        ReportTable(
            "detail_by_district",
            partial(_build_detail_table, level=DISTRICT),
            by_district,
        ),
        ReportTable(
            "top_regions_by_substance",
            reports.top_regions_by_substance,
            by_region | single_year,
        ),
        ReportTable(
            "top_district_names_by_substance",
            partial(reports.top_locations_by_substance, level=DISTRICT),
            by_district | single_year,
        ),
        ReportTable(
            "annual_series_by_substance", reports.annual_series_by_substance, multi_year
        ),
        ReportTable(
            "year_over_year",
            partial(reports.year_over_year, labels=labels),
            multi_year,
            needs_rows=True,
        ),
        ReportTable("trend_tally", reports.trend_tally, multi_year, needs_rows=True),
        ReportTable("totals_by_code", reports.totals_by_code, with_codes),
        ReportTable(
            "annual_series_by_code",
            reports.annual_series_by_code,
            with_codes | multi_year,
        ),
    ]


@dataclass(frozen=True)
class ReportRun:
    """The published output of a report job. Every table has a `selection_id` column.

    `scope` supports further aggregations of the same selections without rereading the facts.
    """

    output: Snapshot
    tables: list[ReportTable]
    scope: CellScope

    def unmatched(self) -> DataFrame:
        """Return the selections that match no rows and therefore have no tables."""
        return (
            self.output.read(STATUS_TABLE).where(~col("matched")).select("selection_id")
        )

    def contents(self) -> DataFrame:
        """Return one row per selection and output table, with its row count and tonnes."""
        status_df = self.output.read(STATUS_TABLE).where("matched")
        required_table_names = [
            when(table.is_called_for(), table.name)
            for table in self.tables
            if not table.needs_rows
        ]
        placeholders_df = status_df.select(
            "selection_id",
            explode(
                array_compact(array(*required_table_names).cast("array<string>"))
            ).alias("result"),
            lit(0).alias("rows"),
            lit(None).cast("double").alias("tonnes"),
        )
        table_dfs = [self._rows_of(table.name) for table in self.tables]
        tonnes = exact_sum(col("tonnes")).cast("double")
        return (
            reduce(DataFrame.union, table_dfs, placeholders_df)
            .groupBy("selection_id", "result")
            .agg(F.sum("rows").alias("row_count"), tonnes.alias("tonnes"))
        )

    def _rows_of(self, table_name: str) -> DataFrame:
        df = self.output.read(table_name)
        tonnes_col = next(
            (c for c in ("tonnes", "sum_t") if c in df.columns), lit(None)
        )
        return df.select("selection_id", lit(table_name), lit(1), tonnes_col)


def write_reports(star: Star, selections: DataFrame, output: Warehouse) -> ReportRun:
    """Write reports for a table of saved selections, replacing any existing report in `output`."""
    return _write_report_tables(
        StarScope(star), substance_labels(star.substances), selections, output
    )


def write_report(star: Star, selection: Selection, output: Warehouse) -> ReportRun:
    """Write the report for one selection, pushing its filters down to the fact table scan."""
    labels = substance_labels(star.substances)
    return _write_report_tables(
        StarScope(star, selection), labels, selection.as_table(output.spark), output
    )


def write_default_report(star: Star, output: Warehouse) -> tuple[Selection, ReportRun]:
    """Derive the default filters from the data and write the corresponding report."""
    selection = default_selection(star)
    return selection, write_report(star, selection, output)


def write_stored_reports(
    warehouse: Warehouse,
    selections: DataFrame | Selection,
    output: Warehouse | None = None,
) -> ReportRun:
    """Write reports for one or more selections from the stored summary, falling back to the view.

    Neither the facts nor the dimensions are read, and nothing is refreshed. The report is written
    to `output`, which defaults to `warehouse`.
    """
    snapshot = warehouse.snapshot()
    source_df = read_stored_rows(snapshot)
    if isinstance(selections, Selection):
        source_df = apply_selection(source_df, selections)
        selections = selections.as_table(warehouse.spark)
    labels = snapshot.read(SUBSTANCE_LABELS).select("substance", "label")
    return _write_report_tables(
        SummaryScope(source_df), labels, selections, output or warehouse
    )


def _write_report_tables(
    source: Scope, labels: DataFrame, selections: DataFrame, output: Warehouse
) -> ReportRun:
    scope = CellScope.store(source, selections)
    flags_df = scope.sums(*SHAPE_FLAGS).drop(*MEASURES)
    status_df = selections.select("selection_id").join(flags_df, "selection_id", "left")
    all_tables = report_tables(labels)

    with output.revise() as revision:
        revision.drop(*(table.name for table in all_tables))
        revision.write(
            STATUS_TABLE, status_df.withColumn("matched", isnotnull("by_region"))
        )
        status_counts = (
            revision.read(STATUS_TABLE)
            .groupBy("matched", *SHAPE_FLAGS)
            .count()
            .collect()
        )
        tables = [
            t
            for t in all_tables
            if any(row.matched and t.suits(row) for row in status_counts)
        ]

        def write_table(table: ReportTable) -> None:
            revision.write(table.name, table.build(scope.where(table.is_called_for())))

        run_concurrently(output.spark, write_table, tables)

    if unmatched_count := sum(row["count"] for row in status_counts if not row.matched):
        log.warning(
            "%d selection(s) match no data; see the table %s",
            unmatched_count,
            STATUS_TABLE,
        )
    return ReportRun(output.snapshot(), tables, scope)


class _DetailCells(SummaryScope):
    """A scope that skips aggregation because report cells are already at the detail table grain."""

    def sums(self, *keys: str) -> DataFrame:
        return self.summary.select(self.by, *keys, *MEASURES)


def _build_detail_table(scope: CellScope, level: str) -> DataFrame:
    return reports.detail_table(_DetailCells(scope.cells, scope.by), level)


def _build_statistics_table(scope: CellScope, key: str) -> DataFrame:
    return reports.cell_statistics(scope.cells, scope.by, key)
