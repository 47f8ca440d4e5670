"""Publish multiple tables in one atomic commit.

A job writes its tables to new folders and then creates a versioned manifest that lists them::

    <location>/_versions/0000000002.json
    <location>/index_vectors/<random>/part-*.parquet
    <location>/index_metadata/<random>/part-*.parquet

Readers use the latest manifest, so they see all of a job's output or none of it, and a job that fails midway has no
visible effect. Written files are never modified or deleted. A location supports one writer at a time; a concurrent
writer fails when its version number already exists.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagequarry.operators.joins import semi_join, find_new_rows, anti_join
from pagequarry.runtime import run_concurrently
from pagequarry.schemas import Table
from pagequarry.sources.filesystem import Location

# Up to this size, rewriting the whole table is cheaper than finding the files affected by a delete.
REWRITE_BYTES = 32 << 20
# At this many folders, the next change compacts the smaller half, so streaming jobs do not accumulate small files.
MOST_FOLDERS = 32
# Every scan must skip tombstoned files, so a delete that would leave more than this many rewrites the whole table.
MOST_RETIRED = 4096

_MANAGED_FOLDER_PATTERN = re.compile(r"\w+/[0-9a-f]{32}")
_log = logging.getLogger(__name__)


class TableError(ValueError):
    """Raised when a table is missing, unreadable or has an unexpected schema."""


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``. The other fields set the file layout; only plain Parquet supports appends."""

    rows: DataFrame
    format: str = "parquet"
    partition_by: str | None = None
    rows_per_file: int | None = None


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table, first deleting existing rows that match ``removing`` on its columns."""

    rows: DataFrame
    removing: DataFrame | None = None


@dataclass(frozen=True)
class Remove:
    """Delete the rows that match ``keys`` on its columns."""

    keys: DataFrame


@dataclass(frozen=True)
class _TableManifest:
    """A table's data folders with their sizes. ``retired`` names tombstoned files, whose rows have been rewritten."""

    schema: dict
    format: str = "parquet"
    folders: dict[str, int] = field(default_factory=dict)
    retired: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Published:
    """A snapshot of the tables at a location. Version 0 means nothing has been published yet.

    ``notes`` holds commit metadata from the publishing job, such as counts of rejected rows.
    """

    spark: SparkSession
    location: str
    version: int = 0
    tables: dict[str, _TableManifest] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Published:
        """Open the latest committed version."""
        location = location.rstrip("/")
        latest_file = Location(spark, f"{location}/_versions/*.json").last_match()
        if latest_file is None:
            return cls(spark, location)
        manifest = json.loads(
            Location(spark, f"{location}/_versions/{latest_file}").read()
        )
        tables = {
            name: _TableManifest(**entry) for name, entry in manifest["tables"].items()
        }
        return cls(spark, location, manifest["version"], tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read the table as of this version. Raises ``TableError`` if it does not exist."""
        if name not in self.tables:
            raise TableError(f"no table {name} is published at {self.location}")
        return self._scan(self.tables[name], list(self.tables[name].folders))

    def find(self, name: str) -> DataFrame | None:
        """Read the table, or return None if it has not been published yet."""
        return self.read(name) if name in self.tables else None

    def cleared(self) -> Published:
        """Return a copy with no tables, so publishing from it inherits nothing from earlier versions."""
        return Published(self.spark, self.location, self.version)

    def folders(self, name: str) -> list[str]:
        """Return the paths of the table's data folders."""
        return [self._resolve(folder) for folder in self.tables[name].folders]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by old versions and failed jobs, including any a running job is writing."""
        referenced = {
            folder for manifest in self.tables.values() for folder in manifest.folders
        }
        table_names = [
            name
            for name in Location(self.spark, self.location).children()
            if not name.startswith("_")
        ]
        existing = [
            f"{name}/{child}"
            for name in table_names
            for child in Location(self.spark, self._resolve(name)).children()
        ]
        return [
            self._resolve(folder)
            for folder in existing
            if _MANAGED_FOLDER_PATTERN.fullmatch(folder) and folder not in referenced
        ]

    def unknown(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Return the ``rows`` whose key is not in the table. Appending only these makes a job idempotent."""
        return (
            find_new_rows(rows, self.read(name), key) if name in self.tables else rows
        )

    def adopt(self, paths: dict[Table, str], notes: dict | None = None) -> Published:
        """Publish existing Parquet tables in place. Their files are neither copied nor modified by later changes."""
        if self.version:
            raise FileExistsError(f"tables are already published at {self.location}")
        tables = {}
        for table, path in paths.items():
            source = Location(self.spark, path)
            tables[table.name] = _TableManifest(
                table.schema.jsonValue(), folders={source.qualified(): source.size()}
            )
        return self._commit(tables, notes or {})

    def publish(
        self, notes: dict | None = None, **changes: Replace | Append | Remove
    ) -> Published:
        """Write the changes, keyed by table name, and commit them atomically. Other tables are unchanged."""
        writes = [
            partial(self._apply, name, change) for name, change in changes.items()
        ]
        return self._commit(
            dict(zip(changes, run_concurrently(self.spark, *writes))), notes or {}
        )

    def _apply(self, name: str, change: Replace | Append | Remove) -> _TableManifest:
        if isinstance(change, Replace):
            return self._write(name, change)
        if isinstance(change, Remove):
            change = Append(self.read(name).limit(0), removing=change.keys)
        if name not in self.tables:
            return self._write(name, Replace(change.rows))
        manifest = self.tables[name]
        output_df = change.rows
        rewrite_dfs, folders, tombstones = self._carry_over(manifest, change.removing)
        for df in rewrite_dfs:
            output_df = (
                df if change.removing is None else anti_join(df, change.removing)
            ).unionByName(output_df)
        new_manifest = self._write(
            name, Replace(output_df.to(StructType.fromJson(manifest.schema)))
        )
        return replace(
            new_manifest, folders=folders | new_manifest.folders, retired=tombstones
        )

    def _write(self, name: str, table: Replace) -> _TableManifest:
        folder = f"{name}/{uuid.uuid4().hex}"
        writer = table.rows.write.format(table.format).option("ignoreNullFields", False)
        if table.rows_per_file:
            writer = writer.option("maxRecordsPerFile", table.rows_per_file)
        writer.save(self._resolve(folder), partitionBy=table.partition_by)
        size_bytes = Location(self.spark, self._resolve(folder)).size()
        return _TableManifest(
            table.rows.schema.toNullable().jsonValue(),
            table.format,
            {folder: size_bytes},
        )

    def _carry_over(
        self, manifest: _TableManifest, removing: DataFrame | None
    ) -> tuple[list[DataFrame], dict, list[str]]:
        """Return the existing rows to rewrite, the folders to retain, and the updated list of tombstoned files."""
        folders_by_size = sorted(manifest.folders, key=manifest.folders.get)
        if removing is not None and sum(manifest.folders.values()) <= REWRITE_BYTES:
            return [self._scan(manifest, folders_by_size)], {}, []
        num_to_compact = (
            len(folders_by_size) // 2 if len(folders_by_size) >= MOST_FOLDERS else 0
        )
        rewrite_dfs = (
            [self._scan(manifest, folders_by_size[:num_to_compact])]
            if num_to_compact
            else []
        )
        retained_folders = folders_by_size[num_to_compact:]
        affected_files = []
        if removing is not None:
            retained_df = self._scan(manifest, retained_folders)
            file_name = F.col("_metadata.file_name")
            matched_df = semi_join(
                retained_df.select(*removing.columns, file_name), removing
            )
            affected_files = [
                row.file_name
                for row in matched_df.select("file_name")
                .distinct()
                .limit(MOST_RETIRED + 1)
                .collect()
            ]
            if len(manifest.retired) + len(affected_files) > MOST_RETIRED:
                return [self._scan(manifest, folders_by_size)], {}, []
            rewrite_dfs.append(retained_df.filter(file_name.isin(affected_files)))
        return (
            rewrite_dfs,
            {folder: manifest.folders[folder] for folder in retained_folders},
            manifest.retired + affected_files,
        )

    def _scan(self, files: _TableManifest, folders: list[str]) -> DataFrame:
        reader = self.spark.read.format(files.format).schema(
            StructType.fromJson(files.schema)
        )
        df = reader.load([self._resolve(folder) for folder in folders])
        return (
            df.filter(~F.col("_metadata.file_name").isin(files.retired))
            if files.retired
            else df
        )

    def _resolve(self, folder: str) -> str:
        """Return the full path. Managed folders are relative so the location can move; external ones have a scheme."""
        return folder if ":" in folder else f"{self.location}/{folder}"

    def _commit(
        self, updated_tables: dict[str, _TableManifest], notes: dict
    ) -> Published:
        version = self.version + 1
        tables = self.tables | updated_tables
        manifest = {
            "version": version,
            "notes": notes,
            "tables": {name: asdict(entry) for name, entry in tables.items()},
        }
        Location(self.spark, f"{self.location}/_versions/{version:010d}.json").create(
            json.dumps(manifest).encode()
        )
        _log.info(
            "published version %d at %s: %s %s",
            version,
            self.location,
            ", ".join(updated_tables),
            notes,
        )
        return Published(self.spark, self.location, version, tables, notes)
