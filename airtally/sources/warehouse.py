"""A warehouse of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes partial writes, or new facts with stale dimensions, and loses
the old data if the job fails. Instead, Spark writes every change to a new folder, and a small JSON
manifest, written last, lists the folders that make up each table:

    <root>/data/<revision>/<table>/...
    <root>/manifests/00000001.json

Files are never overwritten or deleted. A warehouse supports only one writer at a time.
"""

import json
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from airtally.functions.predicates import in_years
from airtally.session import run_concurrently
from airtally.sources.filesystem import StoragePath
from airtally.sources.scratch import create_scratch_folder
from airtally.sources.tables import empty_table

_DATA_PREFIX = "data/"
_YEAR_PARTITION_PREFIX = "year="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTableError(LookupError):
    """Raised when a required table is not found in a folder."""


@dataclass(frozen=True)
class TablePart:
    """One Parquet folder of a table.

    `path` is relative to the warehouse root, unless the folder is external. `years` is set only
    if the folder is partitioned by year.
    """

    path: str
    years: list[int | None] | None = None
    replaced_years: list[int | None] = field(default_factory=list)

    @property
    def is_spent(self) -> bool:
        """Whether later revisions have replaced every year partition in this folder."""
        return self.years is not None and set(self.years) <= set(self.replaced_years)

    def spent_folders(self) -> list[str]:
        """Return the paths of the year partitions that later revisions have replaced."""
        superseded_years = (
            year for year in self.years or () if year in self.replaced_years
        )
        return [_year_partition_path(self.path, year) for year in superseded_years]


@dataclass(frozen=True)
class Table:
    """A table's declared schema and data folders."""

    schema: dict
    parts: list[TablePart]


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of the tables at one manifest version, unaffected by later revisions."""

    spark: SparkSession
    root: str
    version: int = 0
    published_at: float | None = None
    tables: Mapping[str, Table] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema it was written with."""
        if name not in self.tables:
            raise MissingTableError(f"No table {name!r} among {sorted(self.tables)}")
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if not table.parts:
            return empty_table(self.spark, schema)
        return reduce(
            DataFrame.union, [self._read_part(part, schema) for part in table.parts]
        )

    def years(self, name: str) -> list[int]:
        """Return the years of a year-partitioned table without scanning its data."""
        return sorted(
            {year for part in self.tables[name].parts for year in part.years} - {None}
        )

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _read_part(self, part: TablePart, schema: StructType) -> DataFrame:
        path = (
            f"{self.root}/{part.path}"
            if part.path.startswith(_DATA_PREFIX)
            else part.path
        )
        df = self.spark.read.schema(schema).parquet(path)
        if part.replaced_years:
            df = df.where(~in_years(part.replaced_years))
        return df.select(*schema.names)


class Revision:
    """Changes staged on top of a snapshot, invisible to readers until committed."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.name = f"{base.version + 1:08d}-{uuid.uuid4().hex}"
        self.tables = dict(base.tables)
        self.notes = dict(base.notes)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this revision's uncommitted changes."""
        return replace(self.base, tables=self.tables).read(name)

    def adopt(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet data as a table without copying or modifying its files."""
        location = StoragePath(self.base.spark, path)
        if not location.exists():
            raise MissingTableError(f"Nothing to adopt at {location}")
        self.tables[name] = Table(schema.jsonValue(), [TablePart(str(location))])

    def empty(self, name: str, schema: StructType) -> None:
        """Create an empty table, replacing any existing table of that name."""
        self.tables[name] = Table(schema.jsonValue(), [])

    def drop(self, *names: str) -> None:
        """Remove these tables from the manifest, if present, without deleting their files."""
        self.tables = {
            name: table for name, table in self.tables.items() if name not in names
        }

    def write(self, name: str, df: DataFrame) -> None:
        """Create or replace a table."""
        self.tables[name] = Table(
            df.schema.jsonValue(), [TablePart(self._save(name, df.write))]
        )

    def write_by_year(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> None:
        """Create or replace a table, partitioned by year."""
        self.tables[name] = Table(
            df.schema.jsonValue(), [self._by_year(name, df, options)]
        )

    def replace_years(
        self,
        name: str,
        df: DataFrame,
        options: Mapping[str, str] | None = None,
        years: Iterable[int | None] = (),
    ) -> list[int]:
        """Replace the partitions for `years` and for the years in `df`, and return the latter.

        Other partitions keep their files and all their columns. Columns missing from either the
        table or `df` are filled with nulls.
        """
        new_part = self._by_year(name, df, options)
        replaced = set(years)
        if None in set(new_part.years) - replaced:
            raise ValueError("Rows without a year cannot replace a year")
        replaced.update(new_part.years)
        existing_parts = [
            replace(
                part, replaced_years=sorted({*part.replaced_years, *replaced}, key=str)
            )
            for part in self.tables[name].parts
        ]
        schema = self.read(name).unionByName(df, allowMissingColumns=True).schema
        parts = [part for part in (*existing_parts, new_part) if not part.is_spent]
        self.tables[name] = Table(schema.jsonValue(), parts)
        return sorted(set(new_part.years) - {None})

    def add_to_years(
        self,
        name: str,
        df: DataFrame,
        options: Mapping[str, str],
        years: Iterable[int | None],
    ) -> None:
        """Append rows to year partitions that this revision has already replaced.

        Each year is written separately to avoid a sort, which suits input partitioned by year.
        """
        path, table = self._path(name), self.tables[name]

        def append_partition(year: int | None) -> None:
            writer = df.where(in_years([year])).drop("year").write.options(**options)
            writer.parquet(
                _year_partition_path(f"{self.base.root}/{path}", year), mode="append"
            )

        run_concurrently(self.base.spark, append_partition, years)
        existing_parts = [part for part in table.parts if part.path != path]
        self.tables[name] = replace(
            table, parts=[*existing_parts, self._part_by_year(path)]
        )

    def _by_year(
        self, name: str, df: DataFrame, options: Mapping[str, str] | None
    ) -> TablePart:
        path = self._save(name, df.write.options(**(options or {})).partitionBy("year"))
        return self._part_by_year(path)

    def _part_by_year(self, path: str) -> TablePart:
        entries = StoragePath(self.base.spark, f"{self.base.root}/{path}").names()
        years = [
            e.removeprefix(_YEAR_PARTITION_PREFIX)
            for e in entries
            if e.startswith(_YEAR_PARTITION_PREFIX)
        ]
        return TablePart(
            path, [None if year == _NULL_PARTITION else int(year) for year in years]
        )

    def _save(self, name: str, writer: DataFrameWriter) -> str:
        path = self._path(name)
        writer.parquet(f"{self.base.root}/{path}")
        return path

    def _path(self, name: str) -> str:
        return f"{_DATA_PREFIX}{self.name}/{name}"


class Warehouse:
    """Reads the tables under one root folder and commits changes to them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = StoragePath(spark, root)
        self._version_seen: int | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, purpose))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest snapshot by default."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, str(self.root))
        manifest = json.loads(self._manifest(version).read_text())
        manifest["tables"] = {
            name: Table(table["schema"], [TablePart(**part) for part in table["parts"]])
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self.spark, str(self.root), version, **manifest)

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def revise(self) -> Iterator[Revision]:
        """Commit the block's changes atomically, unless it raises. Other tables are unchanged."""
        revision = Revision(self.snapshot())
        yield revision
        manifest = {
            "published_at": time.time(),
            "tables": {name: asdict(table) for name, table in revision.tables.items()},
            "notes": revision.notes,
        }
        self._manifest(revision.base.version + 1).create_with_text(
            json.dumps(manifest, indent=1), draft_name=f"{revision.name}.draft"
        )

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if name not in self.snapshot().tables:
            with self.revise() as revision:
                revision.empty(name, schema)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, then read it back."""
        with self.revise() as revision:
            revision.write(name, df)
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List table and partition folders unused by the latest version, for manual cleanup.

        Folders of a revision that may still be in progress are excluded.
        """
        latest = self.snapshot()
        data_dir = self.root / _DATA_PREFIX
        active_parts = {
            part.path: part for table in latest.tables.values() for part in table.parts
        }
        revisions = [
            rev
            for rev in data_dir.names()
            if int(rev.partition("-")[0]) <= latest.version
        ]
        paths = [
            f"{_DATA_PREFIX}{rev}/{name}"
            for rev in revisions
            for name in (data_dir / rev).names()
        ]
        paths += [
            folder for part in active_parts.values() for folder in part.spent_folders()
        ]
        return [f"{self.root}/{path}" for path in paths if path not in active_parts]

    def _manifest(self, version: int) -> StoragePath:
        return self.root / f"manifests/{version:08d}.json"

    def _latest_version(self) -> int:
        """List the manifests once, then only probe for newer ones, since streams commit many."""
        if self._version_seen is None:
            names = [
                name
                for name in (self.root / "manifests").names()
                if name.endswith(".json")
            ]
            self._version_seen = max(
                (int(name.removesuffix(".json")) for name in names), default=0
            )
        version = self._version_seen
        while self._manifest(version + 1).exists():
            version += 1
        self._version_seen = version
        return version


def _year_partition_path(path: str, year: int | None) -> str:
    return f"{path}/{_YEAR_PARTITION_PREFIX}{_NULL_PARTITION if year is None else year}"
