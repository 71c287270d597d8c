"""Validation of a stored star schema. Issues are logged and returned, and never fail a job."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airtally.operators.integrity import SAMPLE_ROWS, size_profile, table_profile
from airtally.session import run_concurrently
from airtally.sources.scratch import materialize
from airtally.sources.star_store import find_star_snapshot
from airtally.sources.tables import read_as_stored
from airtally.star import SOURCE_NAMES, WAREHOUSE_NAMES, Star, StarTableNames

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The `table_profile` and its rows, keyed and sorted by table name, each with a `sample`."""

    profile: DataFrame
    tables: dict[str, dict]

    @property
    def warnings(self) -> list[str]:
        """One message per empty table and per dimension with missing keys."""
        messages = []
        for name, stats in self.tables.items():
            if stats["is_empty"]:
                messages.append(f"{name} is empty")
            if stats["missing_keys"]:
                messages.append(
                    f"{name} lacks {stats['missing_keys']} key(s) that facts use"
                )
        return messages

    def as_dict(self) -> dict:
        """Return the results as a JSON-serializable dict."""
        return {"tables": self.tables, "warnings": self.warnings}


def validate_folder(spark: SparkSession, folder: str) -> ValidationResult:
    """Validate every table of a warehouse, or the star tables of a flat source folder."""
    snapshot = find_star_snapshot(spark, folder)
    if snapshot:
        return validate_tables(
            {n: snapshot.read(n) for n in snapshot.tables}, WAREHOUSE_NAMES
        )
    source_dfs = run_concurrently(
        spark, partial(read_as_stored, spark, folder), SOURCE_NAMES
    )
    return validate_tables(dict(zip(SOURCE_NAMES, source_dfs)), SOURCE_NAMES)


def validate_tables(
    tables: Mapping[str, DataFrame], star_names: StarTableNames
) -> ValidationResult:
    """Profile and sample tables, check the star schema's referential integrity and log warnings."""
    profile_df = table_profile(Star(*(tables[name] for name in star_names), star_names))
    for name in tables.keys() - set(star_names):
        profile_df = profile_df.unionByName(
            size_profile(name, tables[name]), allowMissingColumns=True
        )
    profile_df = materialize(profile_df, "validation").orderBy("table_name")
    samples = dict(
        zip(
            tables, run_concurrently(profile_df.sparkSession, _preview, tables.values())
        )
    )
    table_stats = {
        row.table_name: row.asDict() | {"sample": samples[row.table_name]}
        for row in profile_df.take(len(tables))
    }
    validation = ValidationResult(profile_df, table_stats)
    for message in validation.warnings:
        log.warning(message)
    return validation


def _preview(table: DataFrame) -> list[dict]:
    return [row.asDict() for row in table.take(SAMPLE_ROWS)]
