"""Keyed merge-on-read Parquet tables for upserts and streaming sinks.

Each numbered commit writes only its changed rows to a new folder; reads resolve the current version
of every key. Nothing is rewritten in place, so an interrupted run leaves the table readable. Commits
are idempotent, so a restarted stream can safely replay one.

Tiered compaction limits the number of folders per read: once 15 commits have changed a period
partition, they are compacted into the next commit, and likewise for 15 such compactions, and so on.
Partitions that no longer change are never rewritten. Each commit's manifest records the folders that
hold each partition; `superseded` lists the remaining folders for retention cleanup.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acequia.errors import MissingInputError
from acequia.operators.frames import latest_per_key, create_literal_df
from acequia.sources import schemas, storage

FOLD = 16
PERIOD_COLUMN = "period"
MANIFEST_FILE = "_holdings.json"
LATEST_MARKER = "_latest"
# Small Parquet pages let a filter on the leading `cluster` column skip nearly all of a file.
WRITE_OPTIONS = {
    "parquet.page.row.count.limit": "1024",
    **dict.fromkeys(storage.SUCCESS_MARKER_OPTIONS, "false"),
}

# Maps each partition folder name to the (commit, compaction level) entries that hold its rows, oldest first.
Manifest = dict[str, list[tuple[int, int]]]
ScopeFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableSpec:
    """Schema, keys and storage layout of a keyed table.

    `period` derives the partition date, which must never change for a given key.
    A key's current version is the one with the highest `precedence`; ties go to the latest commit.
    Rows of an `append_only` table are never updated, so reads need no shuffle.
    Files are sorted by the `cluster` columns to enable data skipping when filtering on them.
    """

    schema: str
    keys: Sequence[str]
    period: Callable[[], Column] | None = None
    precedence: Sequence[str] = ()
    append_only: bool = False
    cluster: Sequence[str] = ()


class CommitLog:
    """Tracks the commit folders of a keyed table. Commits are numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def last_commit(self) -> int:
        """Return the latest complete commit, or -1 if none. Probes from `LATEST_MARKER` to avoid a directory listing."""
        commit = int(
            storage.read_text_file(
                self.spark, storage.join_path(self.path, LATEST_MARKER)
            )
            or -1
        )
        while commit >= 0 and not storage.is_complete(self.spark, self._folder(commit)):
            commit -= 1
        while storage.is_complete(self.spark, self._folder(commit + 1)):
            commit += 1
        return commit

    def superseded(self) -> list[str]:
        """List the folders not referenced by the last two commits. These are safe to delete while the stream runs."""
        latest_commit = self.last_commit()
        referenced = {
            path
            for commit in (latest_commit - 1, latest_commit)
            for path in self._paths(self._holdings(commit))
        }
        names = storage.matching_names(
            self.spark, self.path, f"{storage.VERSION_PREFIX}*"
        )
        folders = []
        for commit in sorted(
            int(name.removeprefix(storage.VERSION_PREFIX)) for name in names
        ):
            if commit < latest_commit - 1:
                paths = [
                    storage.join_path(self._folder(commit), period)
                    for period in self._periods_in(commit)
                ]
                unreferenced = [path for path in paths if path not in referenced]
                folders += (
                    [self._folder(commit)] if unreferenced == paths else unreferenced
                )
        return folders

    def _holdings(self, commit: int) -> Manifest:
        if commit < 0:
            return {}
        if (
            manifest_json := storage.read_text_file(
                self.spark, storage.join_path(self._folder(commit), MANIFEST_FILE)
            )
        ) is None:
            raise MissingInputError(f"the table at {self.path} has no commit {commit}")
        return json.loads(manifest_json)

    def _periods_in(self, commit: int) -> list[str]:
        """List the partition folders a commit wrote rows to. An unpartitioned table uses a single empty name."""
        names = storage.matching_names(self.spark, self._folder(commit), "[!_.]*")
        return sorted(
            {name if name.startswith(f"{PERIOD_COLUMN}=") else "" for name in names}
        )

    def _paths(self, manifest: Manifest) -> Iterator[str]:
        return (
            storage.join_path(self._folder(commit), period)
            for period, entries in manifest.items()
            for commit, _ in entries
        )

    def _folder(self, commit: int) -> str:
        return storage.version_path(self.path, commit)


class KeyedTable(CommitLog):
    """Reads and writes a keyed table described by a `TableSpec`."""

    def __init__(self, spark: SparkSession, path: str, layout: TableSpec) -> None:
        super().__init__(spark, path)
        self.layout = layout
        self.columns = schemas.names(layout.schema)

    def read(
        self,
        as_of: int | None = None,
        scope: ScopeFilter | None = None,
        since: date | None = None,
    ) -> DataFrame:
        """Read the table as of a commit (the latest by default), skipping partitions before `since`.

        `scope` filters the stored rows before deduplication, so if it keeps any version of a key,
        it must keep the current one. It may filter on the `period` column for partition pruning.
        """
        manifest = self._holdings(self.last_commit() if as_of is None else as_of)
        if since and self.layout.period:
            manifest = {
                period: entries
                for period, entries in manifest.items()
                if period >= f"{PERIOD_COLUMN}={since}"
            }
        if not manifest:
            return create_literal_df(self.spark, [], self.layout.schema)
        stored = self._stored(manifest)
        rows = scope(stored) if scope else stored
        current = (
            self._winners(rows)
            if any(len(entries) > 1 for entries in manifest.values())
            else rows
        )
        return current.filter(~F.col("_withdrawn")).select(*self.columns)

    def periods_of(self, rows: DataFrame) -> ScopeFilter:
        """Return a scope filter that prunes a read to the partitions that `rows` belong to."""

        def prune_partitions(stored: DataFrame) -> DataFrame:
            periods = [
                row[0] for row in rows.select(self.layout.period()).distinct().collect()
            ]
            return stored.filter(F.col(PERIOD_COLUMN).isin(periods))

        return prune_partitions

    def changes(self, commit: int) -> DataFrame:
        """Return the rows inserted or updated by a commit."""
        stored = self._scan([self._folder(commit)])
        return stored.filter(
            (F.col("_commit") == commit) & ~F.col("_withdrawn")
        ).select(*self.columns)

    def append(
        self, commit: int, rows: DataFrame, existing_rows: DataFrame | None = None
    ) -> None:
        """Insert the rows whose keys are new. Rows with the same key must be exact duplicates.

        Deduplication runs against the table itself, so duplicates are dropped no matter how late they arrive.
        Keys are checked against `existing_rows`, which defaults to all stored rows in the incoming rows' partitions.
        """
        keys = list(self.layout.keys)
        incoming = rows.select(*self.columns).distinct()
        stored = (
            self.read(commit - 1, self.periods_of(rows))
            if existing_rows is None
            else existing_rows
        )
        self.upsert(
            commit,
            self._gathered(incoming.join(stored.select(*keys), keys, "left_anti")),
        )

    def upsert(self, commit: int, rows: DataFrame) -> None:
        """Insert or update rows. Keys must be unique unless the layout defines a precedence."""
        rows = rows.select(*self.columns)
        if self.layout.precedence:
            rows = latest_per_key(rows, self.layout.keys, self.layout.precedence)
        self._write(commit, rows.withColumn("_withdrawn", F.lit(False)))

    def amend(self, commit: int, rows: DataFrame, delete_condition: Column) -> None:
        """Upsert rows, writing tombstones for those that match `delete_condition`. Keys must be unique."""
        self._write(
            commit, rows.select(*self.columns, delete_condition.alias("_withdrawn"))
        )

    def replace(self, commit: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace the stored `old_rows` with `new_rows`, writing only the differences."""
        keys = list(self.layout.keys)
        before = old_rows.select(*keys, F.struct(*self.columns).alias("old"))
        after = new_rows.select(*keys, F.struct(*self.columns).alias("new"))
        differences = after.join(before, keys, "full").filter(
            ~F.col("new").eqNullSafe(F.col("old"))
        )
        versions = differences.select(
            F.coalesce("new", "old").alias("row"), F.isnull("new").alias("_withdrawn")
        )
        self._write(commit, versions.select("row.*", "_withdrawn"))

    def _write(self, commit: int, versions: DataFrame) -> None:
        folder = self._folder(commit)
        if storage.is_complete(self.spark, folder):
            return
        manifest = self._holdings(commit - 1)
        to_compact = {
            period: compacted
            for period, entries in manifest.items()
            if (compacted := _select_for_compaction(entries))
        }
        versions = versions.withColumn("_commit", F.lit(commit).cast("bigint"))
        if to_compact:
            versions = self._gathered(
                self._winners(
                    versions.unionByName(
                        self._stored(to_compact).select(*versions.columns)
                    )
                )
            )
        partition_columns = (
            {PERIOD_COLUMN: self.layout.period()} if self.layout.period else {}
        )
        versions = versions.withColumns(partition_columns)
        if sort_columns := [*partition_columns, *self.layout.cluster]:
            versions = versions.sortWithinPartitions(*sort_columns)
        versions.write.options(**WRITE_OPTIONS).parquet(
            folder, mode="overwrite", partitionBy=list(partition_columns)
        )

        for period in self._periods_in(commit):
            compacted = to_compact.get(period, [])
            retained = [
                entry for entry in manifest.get(period, []) if entry not in compacted
            ]
            manifest[period] = [*retained, (commit, len(compacted) // (FOLD - 1))]
        storage.write_text_file(
            self.spark, storage.join_path(folder, MANIFEST_FILE), json.dumps(manifest)
        )
        storage.write_text_file(
            self.spark, storage.join_path(self.path, LATEST_MARKER), str(commit)
        )
        storage.mark_complete(self.spark, folder)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance on the leading cluster column to avoid writing many small files after a shuffle by key."""
        return rows.hint("rebalance", *self.layout.cluster[:1])

    def _stored(self, manifest: Manifest) -> DataFrame:
        return self._scan(self._paths(manifest))

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        period_ddl = f", {PERIOD_COLUMN} date" if self.layout.period else ""
        schema = f"{self.layout.schema}, _withdrawn boolean, _commit bigint{period_ddl}"
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _winners(self, versions: DataFrame) -> DataFrame:
        if self.layout.append_only:
            return versions
        versions = versions.select(*self.columns, "_withdrawn", "_commit")
        return latest_per_key(
            versions, self.layout.keys, [*self.layout.precedence, "_commit"]
        )


def _select_for_compaction(entries: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Select a partition's entries to compact, cascading up from level 0 while a level has at least `FOLD - 1` entries."""
    levels, target_level = [level for _, level in entries], 0
    while levels.count(target_level) >= FOLD - 1:
        target_level += 1
    return [entry for entry in entries if entry[1] < target_level]
