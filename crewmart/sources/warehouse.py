"""Sets of Parquet tables with atomic multi-table commits.

A warehouse is a folder of numbered releases. A release is a small manifest that lists the Parquet
folders of each table. Writers only add folders and then publish the next manifest, so readers
see all of a load or none of it, and a failed load needs no cleanup::

    releases/00000007/manifest.json    published manifest, visible to readers
    drafts/<run>/00000001/...          checkpoints of unpublished runs
    tables/<table>/<unique name>/      immutable Parquet files
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from typing import Any, TypeVar
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from crewmart.model import SCHEMAS, STAR_TABLES
from crewmart.operators.joins import join_on, union_all
from crewmart.sources.filesystem import Folder
from crewmart.sources.frames import to_ddl, create_literal_df
from crewmart.sources.partitions import write_partitioned
from crewmart.sources.scratch import scratch_path

RELEASES = "releases"
TABLES = "tables"
DEFAULT_PART = "all"

# The release state entry that holds the highest surrogate key assigned per dimension.
LAST_KEYS = "last_keys"

Result = TypeVar("Result")


class MissingTableError(LookupError):
    """A required table does not exist in the folder."""


class StaleDraftError(RuntimeError):
    """Another writer has published changes to the same tables since a draft was started."""


@dataclass
class Tables:
    """A consistent, read-only set of tables.

    ``entries`` maps each table to its ``columns`` and to the folders of its named ``parts``. If an entry
    also has a ``key``, a row supersedes rows with the same key in earlier parts.
    ``state`` holds job state committed with the tables, such as the last assigned surrogate key.
    """

    folder: Folder
    release: int = 0
    entries: dict[str, dict] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def __contains__(self, table: str) -> bool:
        return table in self.entries

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise MissingTableError(f"no table {table} in {self.folder.uri}")
        return self.read_current(table, list(self.parts(table)))

    def or_empty(
        self, table: str, schema: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return a table, or an empty DataFrame with its declared schema if it does not exist yet."""
        return (
            self[table]
            if table in self
            else create_literal_df(self.spark, [], schema or SCHEMAS[table])
        )

    def parts(self, table: str) -> dict[str, str]:
        """Return a mapping from each of a table's part names to its folder."""
        return self.entries[table]["parts"] if table in self else {}

    def read_parts(self, table: str, parts: Iterable[str]) -> DataFrame:
        """Read the given parts, skipping missing ones. Files in other parts are not listed."""
        schema = self.entries[table]["columns"]
        part_paths = self.parts(table)
        paths = [part_paths[part] for part in parts if part in part_paths]
        return (
            self._scan(paths, schema)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def read_current(self, table: str, parts: Sequence[str]) -> DataFrame:
        """Like ``read_parts``, but exclude rows superseded by a later part in ``parts`` (merge-on-read)."""
        key = self.entries[table].get("key")
        if not key or len(parts) < 2:
            return self.read_parts(table, parts)

        def read_current_rows(index: int) -> DataFrame:
            later_keys_df = self.read_parts(table, parts[index + 1 :]).select(*key)
            return join_on(
                self.read_parts(table, [parts[index]]),
                later_keys_df,
                key,
                "anti",
                null_safe=True,
            )

        return union_all(
            [
                *map(read_current_rows, range(len(parts) - 1)),
                self.read_parts(table, parts[-1:]),
            ]
        )

    def read_together(
        self, tables: Sequence[str], schema: Mapping[str, str]
    ) -> DataFrame:
        """Read several tables in a single scan, adding a ``table_name`` column.

        Missing columns are read as null, and tables that do not exist yet are treated as empty.
        """
        paths = [path for table in tables for path in self.parts(table).values()]
        if not paths:
            return create_literal_df(self.spark, [], {**schema, "table_name": "string"})
        # File paths contain the table name in both plain folders and warehouses.
        table_name = regexp_extract(
            "_metadata.file_path", f".*/({'|'.join(tables)})[./]", 1
        )
        return self._scan(paths, schema).withColumn("table_name", table_name)

    def _scan(self, paths: Sequence[str], schema: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(
            *map(self.folder.resolve, paths)
        )


@dataclass
class Draft(Tables):
    """An unpublished release whose changes are visible only to its writer.

    ``progress`` holds checkpoint data needed to resume a run. It is saved but never published.
    """

    run_id: str = ""
    progress: dict[str, Any] = field(default_factory=dict)

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite a table with ``df``, creating the table if needed."""
        path = self._write(table, df, partition_by)
        self.entries[table] = {
            "columns": dict(df.dtypes),
            "parts": {DEFAULT_PART: path},
        }

    def put(self, table: str, part: str, df: DataFrame) -> None:
        """Add a named part to a table, replacing any existing part with that name."""
        self._add_parts(table, df, {part: self._write(table, df)})

    def put_by(
        self,
        table: str,
        part_expr: Column,
        df: DataFrame,
        large_parts: Sequence[str] = (),
    ) -> None:
        """Like ``put``, but add one part per value of ``part_expr`` in a single write.

        Rows are rebalanced by part to avoid writing a small file from every task.
        Rows in ``large_parts`` already produce large enough files and are not shuffled.
        """
        tagged_df = df.withColumn("part", part_expr)
        path = _new_table_path(table)
        is_large = coalesce(col("part").isin(*large_parts), lit(False))
        output_df = tagged_df.filter(is_large).union(
            tagged_df.filter(~is_large).hint("rebalance", "part")
        )
        write_partitioned(output_df, self.folder.resolve(path), "part")
        partition_dirs = (
            name for name in self.folder.names(path) if name.startswith("part=")
        )
        self._add_parts(
            table,
            df,
            {name.removeprefix("part="): f"{path}/{name}" for name in partition_dirs},
        )

    def overlay(self, table: str, part: str, df: DataFrame, key: Sequence[str]) -> None:
        """Add a part that supersedes existing rows with the same ``key``. ``df`` must have one row per key."""
        self.put(table, part, df)
        self.entries[table]["key"] = list(key)

    def merge_parts(self, table: str, parts: Sequence[str]) -> None:
        """Compact consecutive parts into one, keeping the name of the last."""
        part_paths = self.parts(table)
        part_paths[parts[-1]] = self._write(
            table, self.read_current(table, parts).hint("rebalance")
        )
        for part in parts[:-1]:
            del part_paths[part]

    def adopt(self, source: Tables, tables: Iterable[str]) -> None:
        """Shallow-clone tables from ``source``. Their files are shared and never modified."""
        for table in (name for name in tables if name in source):
            parts = {
                part: source.folder.resolve(path)
                for part, path in source.parts(table).items()
            }
            self.entries[table] = {**source.entries[table], "parts": parts}

    def save(self) -> None:
        """Checkpoint the draft so that a restart with the same run id resumes from here."""
        log = _draft_log_path(self.run_id)
        self._claim(
            log,
            _get_latest_version(self.folder, log) + 1,
            self,
            release=self.release,
            progress=self.progress,
        )

    def start_over(self) -> None:
        """Discard the draft's changes and reset it to the latest release."""
        latest = _find_latest_release(self.folder, self.release)
        self.release, self.entries, self.state, self.progress = (
            latest.release,
            latest.entries,
            latest.state,
            {},
        )

    def conflicts_with(self, later: Tables) -> bool:
        """Return whether a later release changed any table or state entry that this draft also changes."""
        if later.release == self.release:
            return False
        base = _read_release(self.folder, self.release)
        return bool(_get_write_set(base, self) & _get_write_set(base, later))

    def publish(self) -> Tables:
        """Commit all changes atomically, or raise ``StaleDraftError`` on a write conflict.

        Concurrent commits to other tables are preserved, so a busy stream does not block a
        long-running load.
        """
        base = _read_release(self.folder, self.release)
        entries = _get_changed_entries(base.entries, self.entries)
        state = _get_changed_entries(base.state, self.state)
        while not self.conflicts_with(
            latest := _find_latest_release(self.folder, self.release)
        ):
            tables = Tables(
                self.folder,
                latest.release + 1,
                latest.entries | entries,
                latest.state | state,
            )
            if self._claim(RELEASES, tables.release, tables):
                return tables
        raise StaleDraftError(
            f"{self.folder.uri} has changed since release {self.release}"
        )

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        path = _new_table_path(table)
        df.write.parquet(
            self.folder.resolve(path), partitionBy=list(partition_by) or None
        )
        return path

    def _add_parts(self, table: str, df: DataFrame, parts: dict[str, str]) -> None:
        entry = self.entries.get(table, {"columns": {}, "parts": {}})
        self.entries[table] = entry | {
            "columns": entry["columns"] | dict(df.dtypes),
            "parts": entry["parts"] | parts,
        }

    def _claim(
        self, log: str, version: int, tables: Tables, **extra_fields: Any
    ) -> bool:
        manifest = {
            "run_id": self.run_id,
            "entries": tables.entries,
            "state": tables.state,
            **extra_fields,
        }
        return self.folder.claim(
            _manifest_path(log, version), json.dumps(manifest, indent=1)
        )


class Warehouse:
    """The releases stored in one folder. Supports concurrent readers and writers."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        """If ``folder`` is omitted, use scratch space for a dry run whose tables are not retained."""
        self.spark = spark
        self.folder = Folder(
            spark, folder or scratch_path(spark, "warehouse", scoped=False)
        )
        self._last_seen = _get_latest_version(self.folder, RELEASES)

    def read(self, release: int | None = None) -> Tables:
        """Return the tables of a release, by default the latest. Release 0 is the empty warehouse."""
        if release is not None:
            return _read_release(self.folder, release)
        tables = _find_latest_release(self.folder, self._last_seen)
        self._last_seen = tables.release
        return tables

    def draft(self, run_id: str | None = None) -> Draft:
        """Start a new draft, or resume the last checkpoint of ``run_id`` if it has no write conflicts."""
        current = self.read()
        if run_id and (
            version := _get_latest_version(self.folder, _draft_log_path(run_id))
        ):
            saved_draft = Draft(
                self.folder,
                **_read_manifest(self.folder, _draft_log_path(run_id), version),
            )
            if not saved_draft.conflicts_with(current):
                return saved_draft
        return Draft(
            self.folder,
            current.release,
            current.entries,
            current.state,
            run_id or uuid.uuid4().hex,
        )

    def update(
        self, apply_changes: Callable[[Draft], Result], run_id: str | None = None
    ) -> tuple[Tables, Result]:
        """Run ``apply_changes`` on a draft and publish it, retrying on write conflicts.

        Returns the published tables and the result of ``apply_changes``.
        """
        while True:
            draft = self.draft(run_id)
            result = apply_changes(draft)
            try:
                return draft.publish(), result
            except StaleDraftError:
                continue

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or overwrite one table, publish it and read it back."""
        tables, _ = self.update(lambda draft: draft.replace(table, df, partition_by))
        return tables[table]

    def start_from(self, source: Tables) -> "Warehouse":
        """Shallow-clone the star schema from ``source`` if this warehouse does not have one yet."""
        draft = self.draft()
        if not any(table in draft for table in STAR_TABLES):
            draft.adopt(source, STAR_TABLES)
            draft.state.setdefault(LAST_KEYS, source.state.get(LAST_KEYS, {}))
            with suppress(StaleDraftError):
                draft.publish()
        return self

    def roll_back(self, release: int) -> Tables:
        """Republish the star schema of an earlier release. Surrogate keys assigned since then are not reused."""
        earlier = self.read(release)
        if not all(table in earlier for table in STAR_TABLES):
            raise ValueError(f"release {release} holds no complete star")
        star_entries = {table: earlier.entries[table] for table in STAR_TABLES}
        tables, _ = self.update(lambda draft: draft.entries.update(star_entries))
        return tables

    def superseded_folders(self, keep: int) -> list[str]:
        """List this warehouse's own table folders referenced only by releases older than the last ``keep``.

        They can be deleted once no reader uses those releases. The warehouse never deletes them itself.
        """
        if keep < 1:
            raise ValueError("the latest release must be kept")
        releases = [self.read(version) for version in range(1, self.read().release + 1)]

        def get_referenced_paths(subset: Sequence[Tables]) -> set[str]:
            return {
                path
                for tables in subset
                for table in tables.entries
                for path in tables.parts(table).values()
            }

        unused_paths = get_referenced_paths(releases[:-keep]) - get_referenced_paths(
            releases[-keep:]
        )
        return sorted(
            self.folder.resolve(path)
            for path in unused_paths
            if path.startswith(f"{TABLES}/")
        )


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open the latest release of a warehouse, or the ``<table>.parquet`` tables of a plain folder."""
    tables = Warehouse(spark, folder).read()
    if tables.release == 0:
        for table, schema in SCHEMAS.items():
            if tables.folder.exists(f"{table}.parquet"):
                tables.entries[table] = {
                    "columns": schema,
                    "parts": {DEFAULT_PART: f"{table}.parquet"},
                }
    return tables


def _new_table_path(table: str) -> str:
    return f"{TABLES}/{table}/{uuid.uuid4().hex}"


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}


def _get_write_set(before: Tables, after: Tables) -> set[str]:
    """Return the names of changed tables and state entries. The interdependent star tables count as one."""
    names = {
        *_get_changed_entries(before.entries, after.entries),
        *_get_changed_entries(before.state, after.state),
    }
    return {"star" if name in (*STAR_TABLES, LAST_KEYS) else name for name in names}


def _read_release(folder: Folder, version: int) -> Tables:
    if version == 0:
        return Tables(folder)
    manifest = _read_manifest(folder, RELEASES, version)
    return Tables(folder, version, manifest["entries"], manifest["state"])


def _find_latest_release(folder: Folder, known_version: int) -> Tables:
    """Find the latest release by probing forward from ``known_version``, without listing earlier releases."""
    while folder.exists(_manifest_path(RELEASES, known_version + 1)):
        known_version += 1
    return _read_release(folder, known_version)


def _read_manifest(folder: Folder, log: str, version: int) -> dict:
    return json.loads(folder.read_text(_manifest_path(log, version)))


def _draft_log_path(run_id: str) -> str:
    return f"drafts/{quote(run_id, safe='')}"


def _manifest_path(log: str, version: int) -> str:
    return f"{log}/{version:08d}/manifest.json"


def _get_latest_version(folder: Folder, log: str) -> int:
    return max((int(name) for name in folder.names(log) if name.isdigit()), default=0)
