"""Datasets: folders of named tables that are committed through a manifest.

Backups, staging tables, reports and their copies are all datasets. Tables are stored in a subfolder
named after the file format and a hash of the table names. Reloading the same tables overwrites that
subfolder, while any other load gets its own, so the current subfolder never contains stale tables.
Nothing else in the folder is modified.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from wardledger.concurrency import run_concurrently
from wardledger.operators.checksums import checksum
from wardledger.sources.files import join_path, list_names
from wardledger.sources.manifests import IncompleteDataset, manifest_last, read_manifest
from wardledger.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

# These CSV options let quotes, commas, line breaks and leading/trailing whitespace round-trip unchanged.
FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
}


@dataclass(frozen=True)
class WriteOptions:
    """Options for writing a dataset's tables.

    Attributes:
        concurrency: Number of tables written in parallel, which keeps the cluster busy on small tables.
        on_stored: Callback invoked with each table's name after it is written. Raising aborts the write.
        checksums: Whether to record a checksum for each table, computed during the write.
    """

    concurrency: int = 12
    on_stored: Callable[[str], None] = lambda name: None
    checksums: bool = False


@dataclass(frozen=True)
class Dataset:
    """A complete dataset, described by its manifest."""

    spark: SparkSession
    folder: str
    manifest: dict[str, Any]

    @property
    def properties(self) -> dict[str, Any]:
        """Dataset-level metadata recorded by the writer."""
        return self.manifest["properties"]

    @property
    def as_of(self) -> datetime:
        """The snapshot timestamp of the backup or report."""
        return datetime.fromisoformat(self.properties["as_of"])

    @property
    def row_counts(self) -> dict[str, int]:
        """The number of rows written to each table."""
        return {name: entry["rows"] for name, entry in self.manifest["tables"].items()}

    @property
    def checksums(self) -> dict[str, int]:
        """The checksum of each table that was written with checksums enabled."""
        entries = self.manifest["tables"].items()
        return {
            name: int(entry["checksum"])
            for name, entry in entries
            if "checksum" in entry
        }

    @property
    def load_folder(self) -> str:
        """The subfolder containing this dataset's tables and no others."""
        return join_path(self.folder, self.manifest["load"])

    def path(self, name: str) -> str:
        """Return the path to a table's files."""
        return join_path(self.folder, self.manifest["tables"][name]["path"])

    def schema(self, name: str) -> StructType:
        """Return a table's schema."""
        return StructType.fromJson(self.manifest["tables"][name]["schema"])

    def table(self, name: str) -> DataFrame:
        """Read one table."""
        entry = self.manifest["tables"][name]
        schema = self.schema(name)
        df = self._load(entry["path"], schema)
        return df.select(schema.names) if entry["partition_by"] else df

    def tables(self) -> dict[str, DataFrame]:
        """Read all tables, in the order they were passed to the writer."""
        return {name: self.table(name) for name in self.manifest["tables"]}

    def _load(self, path: str, schema: StructType) -> DataFrame:
        file_format = self.manifest["format"]
        reader = (
            self.spark.read.format(file_format)
            .schema(schema)
            .options(**FORMAT_OPTIONS[file_format])
        )
        if file_format == "csv":
            # Null is an empty field and an empty string is "". The default nullValue would conflate them.
            reader = reader.option("nullValue", uuid.uuid4().hex)
        return reader.load(join_path(self.folder, path))


def find_dataset(spark: SparkSession, folder: str) -> Dataset | None:
    """Return the dataset in ``folder``, or None if it is missing or incomplete."""
    manifest = read_manifest(spark, folder)
    return Dataset(spark, str(folder), manifest) if manifest else None


def open_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Return the dataset in ``folder``, raising `IncompleteDataset` if it is missing or incomplete."""
    dataset = find_dataset(spark, folder)
    if dataset is None:
        raise IncompleteDataset(f"no complete data set in {folder}")
    return dataset


def list_datasets(spark: SparkSession, root: str) -> list[Dataset]:
    """List the complete datasets directly under ``root`` that have an ``as_of`` timestamp, oldest first."""
    candidates = (
        find_dataset(spark, join_path(root, name)) for name in list_names(spark, root)
    )
    snapshots = [
        dataset for dataset in candidates if dataset and "as_of" in dataset.properties
    ]
    return sorted(snapshots, key=lambda dataset: dataset.as_of)


def get_latest_dataset(spark: SparkSession, root: str) -> Dataset:
    """Return the latest complete backup or report under ``root``."""
    datasets = list_datasets(spark, root)
    if not datasets:
        raise IncompleteDataset(f"no complete data set below {root}")
    return datasets[-1]


class DatasetWriter(Dataset):
    """Writer for an uncommitted dataset. A table can be read back as soon as it has been added."""

    def add(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write one table and read it back. The schema is preserved even if the table is empty."""
        self.add_all({name: df}, {name: partition_by})
        return self.table(name)

    def add_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
        control: WriteOptions = WriteOptions(),
    ) -> None:
        """Write tables concurrently. ``partition_by`` optionally maps table names to partition columns."""
        load_id = self.manifest["load"]
        file_format = self.manifest["format"]
        paths = {
            name: f"{load_id}/{_validate_table_name(name)}.{file_format}"
            for name in tables
        }

        def write_table(name: str) -> dict[str, Any]:
            df = tables[name]
            partition_cols = list((partition_by or {}).get(name, ()))
            observation = Observation()
            metrics = [count("*").alias("rows")]
            if control.checksums:
                metrics.append(checksum(df).cast("string").alias("checksum"))
            self._save(df.observe(observation, *metrics), paths[name], partition_cols)
            entry = {
                "path": paths[name],
                **observation.get,
                "partition_by": partition_cols,
            }
            log.info("stored %d rows of %s in %s", entry["rows"], name, self.folder)
            control.on_stored(name)
            return {**entry, "schema": df.schema.jsonValue()}

        self.manifest["tables"].update(
            run_concurrently(write_table, tables, control.concurrency)
        )

    def add_routed(
        self, df: DataFrame, route_col: str, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Split ``df`` into several tables in one pass, for input that is too expensive to recompute.

        ``route_col`` holds each row's target table, and ``columns`` maps each table to its columns.
        The input is materialized in its original order, since partitioning by route would sort in each task.
        """
        with temporary_folder(self.spark, "routed") as temp_folder:
            routed_df = materialize(df, "rows", temp_folder)
            self.add_all(
                {
                    name: routed_df.filter(col(route_col) == name).select(*cols)
                    for name, cols in columns.items()
                }
            )

    def _save(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        file_format = self.manifest["format"]
        writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
        if partition_by:
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        writer.mode("overwrite").save(join_path(self.folder, path))


@contextmanager
def writing_dataset(
    spark: SparkSession,
    folder: str,
    properties: Mapping[str, Any] | None = None,
    file_format: str = "parquet",
    tables: Iterable[str] = (),
) -> Iterator[DatasetWriter]:
    """Yield a writer that overwrites the dataset in ``folder``, and commit if the block succeeds.

    Jobs whose set of tables can vary between runs must list the table names in ``tables``.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"file_format must be one of {sorted(FORMAT_OPTIONS)}, got {file_format!r}"
        )
    load_id = f"{file_format}-{hashlib.sha256('/'.join(sorted(tables)).encode()).hexdigest()[:12]}"
    # Standalone tables in the folder would not be overwritten, but a manifest would hide them from readers.
    conflict_patterns = [load_id, *[f"*.{suffix}" for suffix in FORMAT_OPTIONS]]
    with manifest_last(spark, folder, conflict_patterns, properties) as manifest:
        manifest.update(format=file_format, load=load_id, tables={})
        yield DatasetWriter(spark, str(folder), manifest)


def write_dataset(
    tables: Mapping[str, DataFrame],
    folder: str,
    properties: Mapping[str, Any] | None = None,
    *,
    file_format: str = "parquet",
    control: WriteOptions = WriteOptions(),
) -> Dataset:
    """Write ``tables`` as a dataset. All inputs are resolved before the existing dataset is modified."""
    tables = dict(tables)
    if not tables:
        raise ValueError("a data set needs at least one table")
    spark = next(iter(tables.values())).sparkSession
    with writing_dataset(spark, folder, properties, file_format, tables) as writer:
        writer.add_all(tables, control=control)
    return open_dataset(spark, folder)


def store_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Write ``df`` as a single-table dataset and read it back."""
    return write_dataset({name: df}, folder).table(name)


def _validate_table_name(name: str) -> str:
    """Reject unsafe table names to prevent path traversal, since they can come from a database catalog."""
    if (
        not name
        or name.startswith(".")
        or any(character in name for character in "/\\:*?[]{}")
    ):
        raise ValueError(f"{name!r} cannot be used as the name of a table folder")
    return name
