"""A catalog of each site's dumps, updated incrementally as dump lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from wardledger.dumps.catalog import is_dump, summarize_lines, select_dump
from wardledger.streaming.runtime import LiveTable, StreamJob


def backup_catalog(
    backup_files: DataFrame, dump_lines: DataFrame, job: StreamJob
) -> LiveTable:
    """Maintain each site's running dump and line counts and its latest complete dump.

    Streaming state is three numbers per file. A later line can make a complete dump incomplete again, so
    each file's status is persisted and used to recompute the sites affected by each micro-batch.
    """
    spark = dump_lines.sparkSession
    dumps_table = job.table(spark, "dumps", ["site_id", "file_id"])
    catalog_table = job.table(spark, "backup_catalog", ["site_id"])

    def upsert_batch(batch_df: DataFrame, label: str) -> bool:
        # Use an outer join, because Spark would skip the batch if the files side of the join were empty.
        enriched_df = batch_df.join(backup_files, "file_id", "left")
        is_new_batch = dumps_table.upsert(
            enriched_df, label, delete_where=~coalesce(is_dump(), lit(False))
        )
        latest_dump = select_dump("time_complete")
        site_metrics_df = (
            dumps_table.read(
                matching=dumps_table.last_written().select("site_id").distinct()
            )
            .groupBy("site_id")
            .agg(
                count("*").alias("dumps_seen"),
                count_if("is_complete").alias("complete_dumps"),
                F.sum("line_count").alias("lines_seen"),
                latest_dump.file_id.alias("newest_file_id"),
                latest_dump.modified_at.alias("newest_modified_at"),
            )
        )
        catalog_table.upsert(site_metrics_df, label)
        return is_new_batch

    return LiveTable(
        [job.for_each_change(summarize_lines(dump_lines), upsert_batch)],
        catalog_table.read,
    )
