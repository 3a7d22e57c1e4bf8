"""Deliver a report to each site containing only that site's data."""

import json
import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from wardledger.dumps.landing import LANDINGS
from wardledger.operators.reshape import union_all
from wardledger.plans.runlog import logged_run
from wardledger.plans.site_reports import SITES, land_picked_dumps, write_site_reports
from wardledger.reports.bundle import report_cells
from wardledger.settings import ReportSettings
from wardledger.shipping import ship_package
from wardledger.sources.datasets import Dataset, write_dataset
from wardledger.sources.files import absolute_path, join_path
from wardledger.sources.manifests import MANIFEST
from wardledger.sources.scratch import materialize
from wardledger.sources.task_files import task_location

log = logging.getLogger(__name__)

DELIVERIES = "deliveries"
SITE_PLACEHOLDER = "{site_id}"
PAGE_FILE = "page.parquet"


def deliver_site_reports(
    spark: SparkSession,
    backup_root: str,
    work_dir: str,
    destination: str | Callable[[int], str],
    settings: ReportSettings,
    rule: str = "time_complete",
    only_site: int | None = None,
    collation: str | None = None,
) -> Dataset:
    """Build a report from each site's dump, deliver it to that site and record the delivery status.

    ``destination`` is a path template containing ``{site_id}``, or a function mapping a site ID to an
    absolute path. Each delivery is a self-contained dataset that overwrites the previous report. The
    ``status`` in the ``deliveries`` table is ``no_dump``, ``unreadable``, ``incomplete``, ``undelivered``
    or ``sent``. A site without a new report keeps its previous one and does not block other sites.
    """
    if not callable(destination):
        if SITE_PLACEHOLDER not in str(destination):
            raise ValueError(
                f"the destination must contain {SITE_PLACEHOLDER}, or all sites would share it"
            )
        destination = partial(_format_destination, absolute_path(spark, destination))

    with logged_run(log, f"deliveries of {settings.as_of}"):
        landed = land_picked_dumps(spark, backup_root, work_dir, rule, only_site)
        files_df = landed.table("backup_files")
        if only_site is not None:
            files_df = files_df.where(col("site_id") == only_site)
        report = write_site_reports(
            files_df,
            landed.table("dump_lines"),
            work_dir,
            settings,
            rule,
            collation=collation,
        )

        sections = [section["section"] for section in report.properties["sections"]]
        manifest = {
            **report.manifest,
            "tables": {name: report.manifest["tables"][name] for name in sections},
        }
        pages_df = union_all(
            report.table(name).select("site_id", struct("*").alias(name))
            for name in sections
        )
        # A site's report size depends on its service catalogue and date range, not its source row count.
        send_results_df = pages_df.groupBy("site_id").applyInArrow(
            lambda site_report: _send_report(manifest, destination, site_report),
            "site_id long, destination string, send_error string",
        )
        status = (
            when(col("failure") == "no_dump", "no_dump")
            .when(col("status") == "unreadable", "unreadable")
            .when(col("failure").isNotNull(), "incomplete")
            .when(col("send_error").isNotNull(), "undelivered")
            .otherwise("sent")
        )
        status_df = (
            report.table(SITES)
            .join(landed.table(LANDINGS), "file_id", "left")
            .join(send_results_df, "site_id", "left")
            .withColumns({"status": status, "error": coalesce("error", "send_error")})
            .select("site_id", "file_name", "status", "destination", "error")
        )
        properties = {"as_of": settings.as_of, "layout": manifest}
        return write_dataset(
            {DELIVERIES: status_df}, join_path(work_dir, DELIVERIES), properties
        )


def delivered_cells(deliveries: Dataset, destination: str) -> DataFrame:
    """Return each site's delivery status, with the report cells read back from its destination if sent."""
    status_df = deliveries.table(DELIVERIES).select("site_id", "file_name", "status")
    sites_df = status_df.where(col("status") == "sent").select("site_id")
    cells_df = report_cells(
        _read_delivered_reports(sites_df, destination, deliveries.properties["layout"])
    )
    # Stored pages are far smaller than the expanded cells, so Spark would wrongly choose a broadcast join.
    cells_df = cells_df.hint("merge")
    joined_df = status_df.join(
        cells_df.withColumn("status", lit("sent")), ["site_id", "status"], "left"
    )
    return joined_df.select(*status_df.columns, *cells_df.drop("site_id").columns)


@dataclass(frozen=True)
class _DeliveredReports(Dataset):
    """A combined dataset of site reports. Each row of ``pages`` populates its section's struct column."""

    pages: DataFrame

    def table(self, name: str) -> DataFrame:
        """Return one report section across all sites."""
        return self.pages.where(col(name).isNotNull()).select(f"{name}.*")


def _read_delivered_reports(
    sites_df: DataFrame, destination: str, manifest: dict[str, Any]
) -> Dataset:
    """Read the delivered report of each site in ``sites_df``.

    Each task opens its sites' files directly, because Spark's reader would first collect a file
    listing for every site and section in a single process.
    """
    spark = sites_df.sparkSession
    ship_package(spark)
    destination = absolute_path(spark, destination)
    layout = Dataset(spark, destination, manifest)
    schema = StructType(
        [
            StructField(name, layout.schema(name).toNullable())
            for name in manifest["tables"]
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for site_id in batch["site_id"].to_pylist():
                yield from _read_report(
                    manifest, _format_destination(destination, site_id), arrow_schema
                ).to_batches()

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pages_df = materialize(
        sites_df.repartition(num_partitions).mapInArrow(read_reports, schema),
        "delivered",
    )
    return _DeliveredReports(spark, destination, manifest, pages_df)


def _read_report(
    manifest: dict[str, Any], destination: str, arrow_schema: pa.Schema
) -> pa.Table:
    """Read one site's report sections into the format that `_write_report` accepts."""
    fs, report_dir = task_location(destination)
    pages = []
    for name, entry in manifest["tables"].items():
        with fs.open_input_file(
            join_path(report_dir, entry["path"], PAGE_FILE)
        ) as input_file:
            page = pq.ParquetFile(input_file).read(use_threads=False)
        fields = list(arrow_schema.field(name).type)
        arrays = [
            page[field.name].combine_chunks().cast(field.type) for field in fields
        ]
        pages.append(
            pa.table({name: pa.StructArray.from_arrays(arrays, fields=fields)})
        )
    return pa.concat_tables(pages, promote_options="default").combine_chunks()


def _format_destination(destination: str, site_id: int | str) -> str:
    return str(destination).replace(SITE_PLACEHOLDER, str(site_id))


def _send_report(
    manifest: dict[str, Any], destination: Callable[[int], str], report: pa.Table
) -> pa.Table:
    site_id = report["site_id"][0].as_py()
    error = None
    try:
        _write_report(manifest, destination(site_id), report)
    except OSError as exc:
        error = f"{type(exc).__name__}: {exc}"
    return pa.table(
        {
            "site_id": [site_id],
            "destination": [destination(site_id)],
            "send_error": pa.array([error], pa.string()),
        }
    )


def _write_report(manifest: dict[str, Any], destination: str, report: pa.Table) -> None:
    """Write one site's sections, each a struct column of ``report``, then finalize the manifest."""
    fs, report_dir = task_location(destination)

    def write_manifest(content: dict[str, Any]) -> None:
        with fs.open_output_stream(join_path(report_dir, MANIFEST)) as stream:
            stream.write(json.dumps(content, indent=1).encode())

    fs.create_dir(report_dir)
    write_manifest({"state": "writing"})
    tables = {}
    for name, entry in manifest["tables"].items():
        page = pa.Table.from_struct_array(
            report[name].combine_chunks().drop_null()
        ).sort_by("row_no")
        fs.create_dir(join_path(report_dir, entry["path"]))
        pq.write_table(
            page, join_path(report_dir, entry["path"], PAGE_FILE), filesystem=fs
        )
        tables[name] = {**entry, "rows": len(page)}
    write_manifest({**manifest, "tables": tables})
