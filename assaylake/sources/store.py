"""Parquet storage for a study's tables, with atomic multi-table commits.

Spark commits one folder at a time, but a load writes many tables. Every write therefore goes to a new
folder under ``data/``, and a versioned manifest under ``manifests/`` lists the folders that make up
each table. A transaction commits by publishing the next manifest. Commits never modify or delete files,
so readers keep a consistent snapshot, and the output of a failed job is never visible.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.errors import (
    ConcurrentUpdate,
    StudyNotEmpty,
    StudyNotFound,
    UnknownTable,
)
from assaylake.model import Study
from assaylake.operators.reshape import union_all
from assaylake.operators.skew import lookup
from assaylake.schema import (
    ANNOTATIONS,
    LAYER_TABLES,
    LOOKUP_ORDER,
    MEASUREMENTS,
    SAMPLES,
    STUDY_TABLES,
    SUBJECTS,
    VISITS,
    Table,
)
from assaylake.sources.filesystem import FileSystem
from assaylake.workspace import new_temp_path, run_concurrently

_COMMIT_NO = "commit_no"


class Segment(NamedTuple):
    """A data folder of a table. Rows in an upserted segment replace earlier rows with the same key."""

    path: str
    upserted: bool


class StudyStore:
    """Transactional store for one study. ``own_folders`` tracks the folders written by this instance."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.files = FileSystem(spark, location)
        self.own_folders: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> StudyStore:
        """Create the seven empty study tables, unless a study already exists at the location."""
        store = cls(spark, location)
        if not store.exists():
            store.publish(store._empty_snapshot(version=0))
        return store

    @classmethod
    def scratch(cls, spark: SparkSession) -> StudyStore:
        """Create a temporary study in the shared folder for a dry run."""
        return cls.create(spark, new_temp_path(spark, "study"))

    def exists(self) -> bool:
        """Return whether a study exists at this location."""
        return self.files.exists(self._manifest(0))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest snapshot by default."""
        if not self.exists():
            raise StudyNotFound(
                f"there is no study at {self.location}; create it first"
            )
        version = self._latest_version() if version is None else version
        manifest = json.loads(self.files.read_text(self._manifest(version)))
        entries = manifest["tables"].items()
        tables = {
            name: Table(name, entry["columns"], tuple(entry["key"]))
            for name, entry in entries
        }
        segments = {
            name: [Segment(*segment) for segment in entry["segments"]]
            for name, entry in entries
        }
        return Snapshot(self, version, tables, segments, manifest["marks"])

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table. Use a snapshot for consistent reads across tables."""
        return self.snapshot().read(table)

    def append(self, table: Table, df: DataFrame) -> StudyStore:
        """Append rows to one table in a separate transaction."""
        with self.transaction() as transaction:
            transaction.append(table, df)
        return self

    @contextmanager
    def transaction(self, afresh: bool = False) -> Iterator[Transaction]:
        """Stage writes and commit them atomically if the block exits without error.

        With ``afresh``, the transaction starts from empty tables and overwrites the study.
        """
        base = self.snapshot()
        transaction = Transaction(
            self._empty_snapshot(base.version) if afresh else base, exclusive=afresh
        )
        try:
            yield transaction
        except Exception:
            transaction.discard()
            raise
        transaction.commit()

    def compact(self, *tables: Table, only_small: bool = False) -> None:
        """Compact each table into one segment so that reads no longer need to merge upserts.

        Rows are sorted within partitions, which needs no shuffle. Parquet page statistics then let a query
        for one entity, subject or peak skip most of each file. With ``only_small``, an old segment is kept if
        it is larger than all later ones combined, so each row is rewritten only a logarithmic number of times.
        """
        with self.transaction() as transaction:
            for name, table in {
                physical.name: physical
                for table in tables
                for physical in _get_physical_tables(table)
            }.items():
                n_retained = (
                    self._settled(transaction.base.segments.get(name, []))
                    if only_small
                    else 0
                )
                df, sort_cols = transaction.read(
                    table, skip=n_retained
                ), LOOKUP_ORDER.get(name, table.key)
                transaction.clear(table, keep=n_retained)
                transaction.append(
                    table, df.sortWithinPartitions(*sort_cols) if sort_cols else df
                )

    def unused_folders(self) -> list[str]:
        """List folders that the latest snapshot does not reference. Some may belong to a running job."""
        segment_lists = self.snapshot().segments.values()
        referenced = {
            segment.path.split("/")[0]
            for segments in segment_lists
            for segment in segments
        }
        return [
            self.folder(name)
            for name in sorted(set(self.files.names_in(self.folder(""))) - referenced)
        ]

    def folder(self, path: str) -> str:
        """Return the full path of a segment."""
        return f"{self.location}/data/{path}"

    def publish(self, snapshot: Snapshot) -> bool:
        """Write a snapshot's manifest. Return False if another writer already published that version."""
        tables = {
            name: {
                "columns": table.columns,
                "key": table.key,
                "segments": snapshot.segments[name],
            }
            for name, table in snapshot.tables.items()
        }
        manifest = json.dumps({"tables": tables, "marks": snapshot.marks})
        return self.files.publish_text(self._manifest(snapshot.version), manifest)

    def _settled(self, segments: list[Segment]) -> int:
        """Count the leading segments that are each larger than all later ones combined.

        Return 0 if any segment is upserted, since it can replace rows in every earlier segment.
        """
        if any(segment.upserted for segment in segments):
            return 0
        sizes = [self.files.size(self.folder(segment.path)) for segment in segments]
        return next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            max(len(sizes) - 2, 0),
        )

    def _empty_snapshot(self, version: int) -> Snapshot:
        tables = {table.name: table for table in STUDY_TABLES}
        return Snapshot(self, version, tables, {name: [] for name in tables}, {})

    def _manifest(self, version: int) -> str:
        return f"{self.location}/manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self.files.exists(self._manifest(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables at one version. ``marks`` stores the progress of restartable jobs."""

    store: StudyStore
    version: int
    tables: dict[str, Table]
    segments: dict[str, list[Segment]]
    marks: dict[str, Any]

    def table(self, name: str) -> Table:
        """Look up the definition of one of the study's tables by name."""
        known_tables = {**self.tables, MEASUREMENTS.name: MEASUREMENTS}
        if name not in known_tables:
            raise UnknownTable(
                f"the study has no table {name}; it has {', '.join(known_tables)}"
            )
        return known_tables[name]

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. A table that was never written is empty."""
        df = self._scan(table)
        if any(
            self._paths(physical, only_upserted=True)
            for physical in _get_physical_tables(table)
        ):
            latest_upserts = (
                self._scan(table, only_upserted=True)
                .groupBy(*table.key)
                .agg(F.max(_COMMIT_NO).alias("_replaced_at"))
            )
            is_current = F.col(_COMMIT_NO) >= F.coalesce("_replaced_at", F.lit(0))
            df = lookup(df, latest_upserts, table.key, "left").where(is_current)
        return df.select(*table.columns)

    def study(self) -> Study:
        """Read the seven study tables as a ``Study``."""
        return Study(
            *map(self.read, (SUBJECTS, VISITS, SAMPLES, MEASUREMENTS, ANNOTATIONS))
        )

    def require_empty(self, error_hint: str) -> None:
        """Raise ``StudyNotEmpty`` if any of the seven study tables contains rows."""
        if any(
            self._paths(table) and not self._scan(table).isEmpty()
            for table in STUDY_TABLES
        ):
            raise StudyNotEmpty(f"{self.store.location} holds rows; {error_hint}")

    def _paths(self, table: Table, only_upserted: bool = False) -> list[str]:
        segments = self.segments.get(table.name, [])
        return [
            self.store.folder(path)
            for path, upserted in segments
            if upserted or not only_upserted
        ]

    def _scan(self, table: Table, only_upserted: bool = False) -> DataFrame:
        if table is MEASUREMENTS:
            return union_all(
                self._scan(layer, only_upserted).withColumn("layer", F.lit(layer.name))
                for layer in LAYER_TABLES
            )
        stored_table = Table(table.name, {**table.columns, _COMMIT_NO: "bigint"})
        paths = self._paths(table, only_upserted)
        spark = self.store.spark
        return (
            spark.read.schema(stored_table.ddl).parquet(*paths)
            if paths
            else empty_table(spark, stored_table)
        )


class Transaction:
    """A set of uncommitted writes. Multiple threads may write through the same transaction.

    An ``exclusive`` transaction commits only if no other transaction has committed since it began.
    """

    def __init__(self, base: Snapshot, exclusive: bool = False) -> None:
        self.base = base
        self.spark = base.store.spark
        self._exclusive = exclusive
        self._relied_on: set[str] = set()
        self._changed: dict[str, Table] = {}
        self._cleared: dict[str, int] = {}
        self._folders: list[str] = []
        self._added: list[tuple[str, Segment]] = []
        self._marks: dict[str, Any] = {}

    def read(self, table: Table, skip: int = 0) -> DataFrame:
        """Read a table as of the start of the transaction, excluding its ``skip`` oldest segments."""
        self._rely_on(table)
        segments = {
            name: table_segments[skip:]
            for name, table_segments in self.base.segments.items()
        }
        return replace(self.base, segments=segments).read(table)

    def require_empty(self, error_hint: str) -> None:
        """Raise ``StudyNotEmpty`` if the study has rows, and fail the commit if any are added concurrently."""
        self._relied_on.update(table.name for table in STUDY_TABLES)
        self.base.require_empty(error_hint)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and return a DataFrame backed by the written files.

        Columns outside the declared schema are also returned, but are not visible to readers of the table.
        """
        return self._write(table, df, upserted=False)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows and return a DataFrame backed by the written files.

        The new rows replace all earlier rows with the same key. Only the new rows are written,
        regardless of the table's size.
        """
        if not table.key:
            raise ValueError(f"table {table.name} has no key to upsert by")
        self._rely_on(table)
        return self._write(table, df, upserted=True)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        self.clear(table)
        return self.append(table, df)

    def clear(self, table: Table, keep: int = 0) -> None:
        """Remove the rows a table had at the start of the transaction, except its ``keep`` oldest segments."""
        self._rely_on(table)
        for physical in _get_physical_tables(table):
            self._changed[physical.name] = physical
            self._cleared[physical.name] = keep

    def mark(self, name: str, progress: Any) -> None:
        """Record a job's progress, as a JSON value, in the same commit as its rows."""
        self._marks[name] = progress

    def commit(self) -> None:
        """Commit on top of any concurrent commits, failing if they modified data that this transaction read.

        An append also conflicts with a concurrent upsert that committed first, which would hide the appended rows.
        """
        if not (self._changed or self._marks or self._exclusive):
            return
        base = latest = self.base
        while not base.store.publish(self._applied_to(latest)):
            latest = base.store.snapshot()
            conflicts = [
                name
                for name in self._relied_on
                if latest.segments.get(name) != base.segments.get(name)
            ]
            conflicts += [
                name
                for name in self._marks
                if latest.marks.get(name) != base.marks.get(name)
            ]
            conflicts += [
                name
                for name, _ in self._added
                if _get_upserted_segments(latest, name)
                - _get_upserted_segments(base, name)
            ]
            if conflicts or self._exclusive:
                self.discard()
                conflict_names = ", ".join(sorted(set(conflicts))) or "the study"
                raise ConcurrentUpdate(
                    f"another job changed {conflict_names} meanwhile"
                )

    def discard(self) -> None:
        """Roll back the transaction by deleting the folders it has written."""
        for folder in self._folders:
            self.base.store.files.delete_folder(folder)

    def _rely_on(self, table: Table) -> None:
        self._relied_on.update(
            [physical.name for physical in _get_physical_tables(table)]
        )

    def _write(self, table: Table, df: DataFrame, upserted: bool) -> DataFrame:
        if not set(table.columns.items()) <= set(df.dtypes):
            raise ValueError(
                f"table {table.name} needs the columns {table.ddl}, not {df.dtypes}"
            )
        store = self.base.store
        folder = f"{table.name}-{uuid.uuid4().hex}"
        self._folders.append(store.folder(folder))
        store.own_folders.add(store.folder(folder))
        versioned_df = df.withColumn(
            _COMMIT_NO, F.lit(self.base.version + 1).cast("bigint")
        )

        def write_layer(layer: str) -> str | None:
            path = f"{folder}/layer={layer}"
            layer_df = versioned_df.where(F.col("layer") == layer).drop("layer")
            layer_df.write.parquet(store.folder(path))
            return (
                None
                if self.spark.read.schema(layer_df.schema)
                .parquet(store.folder(path))
                .isEmpty()
                else path
            )

        if table is MEASUREMENTS:
            # Write layers separately: with default settings, ``partitionBy`` would sort each task's rows by layer.
            paths = run_concurrently(
                self.spark,
                *(partial(write_layer, physical.name) for physical in LAYER_TABLES),
            )
        else:
            versioned_df.write.parquet(store.folder(folder))
            paths = [folder]
        for physical, path in zip(_get_physical_tables(table), paths):
            self._changed[physical.name] = physical
            if path is not None:
                needs_merge = upserted and bool(self.base.segments.get(physical.name))
                self._added.append((physical.name, Segment(path, needs_merge)))
        return self.spark.read.schema(df.schema).parquet(store.folder(folder))

    def _applied_to(self, latest: Snapshot) -> Snapshot:
        segments = dict(latest.segments)
        for name in self._changed:
            retained_segments = latest.segments.get(name, [])[: self._cleared.get(name)]
            segments[name] = retained_segments + [
                segment for target, segment in self._added if target == name
            ]
        tables = latest.tables | self._changed
        marks = latest.marks | self._marks
        return Snapshot(latest.store, latest.version + 1, tables, segments, marks)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer can prune from the plan."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {column}"
        for column, data_type in table.columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def _get_upserted_segments(snapshot: Snapshot, name: str) -> set[Segment]:
    return {segment for segment in snapshot.segments.get(name, []) if segment.upserted}


def _get_physical_tables(table: Table) -> tuple[Table, ...]:
    return LAYER_TABLES if table is MEASUREMENTS else (table,)
