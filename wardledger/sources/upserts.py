"""A table on plain Parquet that supports upserts and deletes by key."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    month,
    pmod,
    row_number,
    year,
)
from pyspark.sql.types import StructType

from wardledger.sources.files import exists, join_path, read_record, write_record

SITE_BUCKETS = 256


def site_partition() -> Column:
    """Return a partition expression that buckets by ``site_id``, for tables updated site by site."""
    return pmod(col("site_id"), lit(SITE_BUCKETS))


def month_partition(date_col: str) -> Column:
    """Return a ``yyyyMM`` partition expression, for tables whose updates mostly affect recent dates."""
    return year(date_col) * 100 + month(date_col)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table in ``folder``, updated through labeled, idempotent commits (steps).

    A commit writes the changed rows to their partitions as deltas, then records its label in a commit
    log. Readers take the latest committed row per key, so an interrupted write is never visible and
    can be retried. Every ``steps_per_copy``-th update of a partition compacts it into a full snapshot
    instead, which bounds read amplification. A partition's versions rotate through a fixed set of folders,
    so it retains at most two snapshots and their deltas. Unaffected partitions are not rewritten.

    ``partition`` is an integer expression over key columns, with at most a few thousand distinct values.
    Neither it nor ``steps_per_copy`` may change once the table exists. Concurrent writers are unsupported.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    steps_per_copy: int = 16
    partition: Column | None = None

    def has_applied(self, label: str) -> bool:
        """Return whether the commit log contains ``label``."""
        return exists(self.spark, self._ledger_entry(label))

    def step_count(self) -> int:
        """Return the number of completed commits."""
        last_commit = self._last_step()
        return last_commit["step"] + 1 if last_commit else 0

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current state of the table.

        ``matching`` holds values for a subset of the key columns, including those used for partitioning.
        If given, only rows matching those values are returned, and all other partitions are pruned.
        """
        commit = self._finished_step()
        if matching is None:
            return self._current(
                self._stored(commit, commit["versions"]), commit["versions"]
            )
        partitions = self._parts_of(matching)
        versions = {
            part: version
            for part, version in commit["versions"].items()
            if part in partitions
        }
        keys_df = matching.select(
            [col(key).alias(f"_{key}") for key in matching.columns]
        )
        join_condition = [
            col(key).eqNullSafe(col(f"_{key}")) for key in matching.columns
        ]
        return self._current(
            self._stored(commit, versions).join(keys_df, join_condition, "semi"),
            versions,
        )

    def last_written(self) -> DataFrame:
        """Return the rows inserted, updated or deleted by the latest commit."""
        return self._changes(self._finished_step()).drop("_deleted")

    def upsert(
        self, changes_df: DataFrame, label: str, delete_where: Column | None = None
    ) -> bool:
        """Upsert ``changes_df``, which must have one row per key, deleting keys that match ``delete_where``.

        Returns False, without computing anything, if ``label`` has already been committed.
        """
        if self.has_applied(label):
            return False
        previous = self._last_step() or {"step": -1, "versions": {}}
        is_deleted = (
            lit(False) if delete_where is None else coalesce(delete_where, lit(False))
        )
        df = changes_df.withColumn("_deleted", is_deleted)
        commit = {
            "step": previous["step"] + 1,
            "label": label,
            "schema": df.schema.jsonValue(),
        }
        df.write.mode("overwrite").parquet(self._changes_folder(commit))

        new_versions = {
            part: previous["versions"].get(part, -1) + 1
            for part in self._parts_of(self._changes(commit))
        }
        if new_versions:
            self._write_versions(commit, new_versions)
        commit["versions"] = previous["versions"] | new_versions
        write_record(self.spark, self._step_record(commit["step"]), commit)
        write_record(self.spark, self._ledger_entry(label), {"step": commit["step"]})
        return True

    def _write_versions(
        self, commit: Mapping[str, Any], versions: Mapping[str, int]
    ) -> None:
        """Write a commit's changes to their partitions, compacting those that are due for a snapshot."""
        slots = [version % (2 * self.steps_per_copy) for version in versions.values()]
        slot = map_from_arrays(lit([int(part) for part in versions]), lit(slots))[
            col("_part")
        ]
        df = self._changes(commit).withColumn("_part", self._part())
        to_compact = {
            part: version - 1
            for part, version in versions.items()
            if version and version % self.steps_per_copy == 0
        }
        if to_compact:
            changes_df = df.withColumn("_turn", lit(2 * self.steps_per_copy))
            should_purge = col("_deleted") & col("_part").isin(
                [int(part) for part in to_compact]
            )
            df = self._latest(
                self._stored(commit, to_compact).unionByName(changes_df)
            ).filter(~should_purge)
        writer = (
            df.withColumn("_turn", slot)
            .hint("rebalance", "_part")
            .write.partitionBy("_part", "_turn")
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            join_path(self.folder, "rows"), "overwrite"
        )

    def _part(self) -> Column:
        return (
            lit(0)
            if self.partition is None
            else coalesce(self.partition.cast("int"), lit(-1))
        )

    def _parts_of(self, df: DataFrame) -> set[str]:
        return {str(part) for (part,) in df.select(self._part()).distinct().collect()}

    def _changes_folder(self, commit: Mapping[str, Any]) -> str:
        return join_path(self.folder, f"changes-{commit['step'] % 2}")

    def _changes(self, commit: Mapping[str, Any]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(commit["schema"]))
        return reader.parquet(self._changes_folder(commit))

    def _step_record(self, step: int) -> str:
        """Return a commit's metadata path. Two files alternate, so the last completed commit is preserved."""
        return join_path(self.folder, f"_begun-{step % 2}.json")

    def _ledger_entry(self, label: str) -> str:
        return join_path(self.folder, "_ledger", f"{quote(label, safe='')}.json")

    def _last_step(self) -> dict[str, Any] | None:
        candidates = [
            read_record(self.spark, self._step_record(step)) for step in (0, 1)
        ]
        completed = [
            commit
            for commit in candidates
            if commit and self.has_applied(commit["label"])
        ]
        return max(completed, key=lambda commit: commit["step"], default=None)

    def _finished_step(self) -> dict[str, Any]:
        last_commit = self._last_step()
        if last_commit is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder} yet")
        return last_commit

    def _stored(
        self, commit: Mapping[str, Any], versions: Mapping[str, int]
    ) -> DataFrame:
        """Read the latest snapshot and subsequent deltas of each partition in ``versions``."""
        base_path = join_path(self.folder, "rows")
        folders = [
            join_path(
                base_path,
                f"_part={part}",
                f"_turn={read_version % (2 * self.steps_per_copy)}",
            )
            for part, version in versions.items()
            for read_version in range(
                version - version % self.steps_per_copy, version + 1
            )
        ]
        if not folders:
            return (
                self._changes(commit)
                .limit(0)
                .withColumns({"_part": lit(0), "_turn": lit(0)})
            )
        schema = (
            StructType.fromJson(commit["schema"])
            .add("_part", "integer")
            .add("_turn", "integer")
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*folders)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_turn"))
        return (
            df.withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _current(self, df: DataFrame, versions: Mapping[str, int]) -> DataFrame:
        has_deltas = any(version % self.steps_per_copy for version in versions.values())
        latest_df = self._latest(df) if has_deltas else df
        return latest_df.filter(~col("_deleted")).drop("_deleted", "_part", "_turn")
