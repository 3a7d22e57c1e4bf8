"""Utilities for reading tables as streams and writing streams to persisted tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardledger.schemas import SCHEMAS
from wardledger.session import lent_settings, filter_unset_settings
from wardledger.sources.files import folder_bytes, join_path
from wardledger.sources.tables import conform_to_schema, resolve_table_path
from wardledger.sources.upserts import UpsertTable

# Without a watermark, state grows with the number of patients and would not fit in executor heap memory.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = 32 * 1024**3
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a file stream with the declared schema.

    A backlog is processed in micro-batches of about ``batch_bytes``. Raises `SchemaError` if the
    existing files are missing a declared column.
    """
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    path = resolve_table_path(spark, data_dir, table_name)
    # Validate existing files, since an explicit schema would silently read missing columns as nulls.
    if folder_bytes(spark, path):
        conform_to_schema(spark.read.parquet(path), table_name)
    parent, _, basename = path.rpartition("/")
    # Use a glob pattern so the table can be either a single file or a directory.
    return reader.parquet(f"{parent}/{{{basename}}}")


@dataclass(frozen=True)
class StreamJob:
    """Storage location and trigger configuration for a streaming job.

    Attributes:
        folder: Root directory for checkpoints and tables. Restarting with the same folder resumes the job.
        interval: Processing-time trigger, e.g. ``"1 minute"``. None processes available data and stops.
        state_partitions: Number of state store partitions, fixed for the checkpoint's lifetime. Defaults to
            the session's shuffle partition count. Every micro-batch commits every store, however small.
    """

    folder: str
    interval: str | None = None
    state_partitions: int | None = None

    def table(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> UpsertTable:
        """Return the named upsert table in the job's directory."""
        return UpsertTable(
            spark, join_path(self.folder, name), keys, partition=partition
        )

    def start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        checkpoint_name: str = "main",
    ) -> StreamingQuery:
        """Start a query, using the RocksDB state store unless the session configures another provider."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", join_path(self.folder, "checkpoints", checkpoint_name)
        )
        settings = filter_unset_settings(spark, STATE_STORE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config at startup, so a temporary override is enough.
        with lent_settings(spark, settings):
            return writer.trigger(**trigger).start()

    def for_each_change(
        self, changes: DataFrame, batch_handler: Callable[[DataFrame, str], bool]
    ) -> StreamingQuery:
        """Call ``batch_handler(batch_df, batch_label)`` with the changed rows of each micro-batch.

        The handler returns whether it consumed the rows. A batch replayed after a restart has the same
        label, which upsert tables use to skip it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not batch_handler(batch_df, f"batch-{batch_id}"):
                # Force evaluation: Spark commits a batch's state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
        return self.start(changes.sparkSession, writer)

    def upsert(
        self,
        changes: DataFrame,
        table_name: str,
        keys: Sequence[str],
        delete_where: Column | None = None,
    ) -> "LiveTable":
        """Upsert a streaming aggregation into a table. Each micro-batch writes only the keys it changed."""
        table = self.table(changes.sparkSession, table_name, keys)
        query = self.for_each_change(
            changes,
            lambda batch_df, batch_label: table.upsert(
                batch_df, batch_label, delete_where
            ),
        )
        return LiveTable([query], table.read)


@dataclass(frozen=True)
class LiveTable:
    """A persisted result and the streaming queries that keep it up to date."""

    queries: list[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the queries to terminate and return the persisted result. Query failures propagate."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. The job can be resumed later."""
        for query in self.queries:
            query.stop()
